"""The wholesale warehouse model and its jobs: staging, dimensions, facts, checks, migrations, rollback, reports."""
