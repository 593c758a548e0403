"""Definitions of warehouse tables as text, so that each batch can archive the one it used.

Everything but the builder is data.  The builder is archived by its import name, with its named
arguments; a builder that changes in any other way gets a new name, so old batches keep theirs.
"""

from __future__ import annotations

import json
from dataclasses import fields
from importlib import import_module

from tidewater.plans.model import TableSpec


def archived(spec: TableSpec) -> str:
    """The definition as JSON text."""
    values = {f.name: getattr(spec, f.name) for f in fields(spec)}
    return json.dumps(values | {"build": f"{spec.build.__module__}:{spec.build.__qualname__}"})


def _tuples(value):
    return tuple(_tuples(v) for v in value) if isinstance(value, list) else value


def restored(text: str) -> TableSpec:
    """The definition that ``archived`` turned into text."""
    values = {name: _tuples(value) for name, value in json.loads(text).items()}
    module, name = values["build"].split(":")
    return TableSpec(**values | {"build": getattr(import_module(module), name)})
