"""Finding benchmark passages in documents by spaced seeds, with tolerance for changed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

#: Token positions that each seed looks at; the positions between them may differ.  Wherever two
#: of ten words in a row are changed, one of these masks fits between the changes.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 5), (0, 1, 2, 6, 8))
SPAN = 1 + max(map(max, MASKS))
#: Items with fewer words have to occur whole; with fewer than PHRASE, they have to be the whole text.
WHOLE, PHRASE = 10, 5
#: Tokens whose seeds are spread out at a time, which bounds the memory a long text needs.
CHUNK = 4096
#: Most numbers that are sent to every executor (32 MB); larger tables are joined by a shuffle.
BROADCAST_NUMBERS = 4_000_000


def _tokens(text: str) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a column."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _short(size: int, *tokens) -> Column:
    """Hash of a whole item of ``size`` words."""
    return F.xxhash64(F.lit(-size), *tokens[:size])


def _seeds(texts: DataFrame, sizes: tuple[int, ...] = ()) -> DataFrame:
    """Rows of (…, tokens) to one row per seed, with its position and hash.

    ``sizes`` adds hashes of that many words in a row, for items that have to occur whole."""
    if sizes:  # so that seeds start up to the last word
        texts = texts.withColumn("tokens", F.when(F.size("tokens") > 0, F.concat("tokens", F.array_repeat(F.lit(0).cast("long"), SPAN - 1))))
    chunks = F.expr(f"""transform(sequence(0, size(tokens) - {SPAN}, {CHUNK}),
        at -> struct(at, slice(tokens, at + 1, {CHUNK + SPAN - 1}) as part))""")
    keys = [c for c in texts.columns if c != "tokens"]
    parts = texts.where(F.size("tokens") >= SPAN).select(*keys, F.explode(chunks).alias("c")).select(*keys, "c.at", "c.part")
    length = f"size(part) - {SPAN - 1}"
    columns = [f"sequence(at, at + {length} - 1)"] + [f"slice(part, {i + 1}, {length})" for i in range(SPAN)]
    windows = parts.select(*keys, F.expr(f"inline(arrays_zip({', '.join(columns)}))").alias("position", *(f"t{i}" for i in range(SPAN))))
    hashes = F.array(*(F.xxhash64(F.lit(n), *(f"t{i}" for i in mask)) for n, mask in enumerate(MASKS)), *(_short(n, *(f"t{i}" for i in range(n))) for n in sizes))
    return windows.select(*keys, "position", F.explode(hashes).alias("seed"))


def _sized(df: DataFrame, numbers: str = "4") -> DataFrame:
    """A stored table, marked for broadcast when it holds few numbers; ``numbers`` counts those of a row."""
    total = df.agg(F.sum(F.expr(numbers))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_NUMBERS else df


def _item_seeds(items: DataFrame) -> DataFrame:
    """One row per seed, item and place, also where an item repeats itself: only the words around
    a repeated phrase tell which of its places a text has copied."""
    short = F.coalesce(*(F.when(F.size("tokens") == n, _short(n, *(F.get("tokens", F.lit(i)) for i in range(n)))) for n in range(1, WHOLE)))
    seeds = _seeds(items.where(F.size("tokens") >= WHOLE)).unionByName(
        items.where(F.size("tokens").between(1, WHOLE - 1)).select("item_id", F.lit(0).alias("position"), short.alias("seed")))
    return seeds.select("seed", "item_id", F.col("position").alias("item_position")).distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that repeat a passage of ``benchmark`` (item_id, text).

    A shared seed proposes an alignment of document and item.  It counts when some stretch of
    ``window`` aligned words (the whole item if that is shorter) has at least a share of
    ``similarity`` equal words, so replaced words do not hide a copy.

    Returns one row per leaking text and item: ``doc_id``, ``text_hash`` (XXH64 of the text),
    ``item_id``, ``similarity`` of the best stretch and ``equal_words`` on that alignment.
    Items of fewer than ten words have to occur whole, and those of fewer than five have to be
    the whole text.  Null and empty texts and items match nothing; repeated rows are reported once.
    """
    items = saved(benchmark.select("item_id", _tokens("text").alias("tokens")).distinct(), "items")
    item_seeds = saved(_item_seeds(items), "seeds")
    sizes = tuple(r[0] for r in items.select(F.size("tokens")).distinct().collect() if 0 < r[0] < WHOLE)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _tokens("text").alias("tokens"))
    hits = _seeds(texts, sizes).join(_sized(item_seeds), "seed").select(
        "doc_id", "text_hash", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
    hits = saved(hits.distinct(), "hits").alias("h")

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash"))
    aligned = (
        rows.join(_sized(hits), same).select("h.*", _tokens("d.text").alias("tokens"))
        .join(_sized(items.withColumnRenamed("tokens", "item"), "1 + size(item)"), "item_id")
    )
    aligned = aligned.withColumn("start", F.greatest(F.lit(0), -F.col("shift"))).withColumn(
        "length", F.expr("least(size(item), size(tokens) - shift) - start"))
    equal = aligned.withColumn("equal", F.expr("""zip_with(slice(tokens, start + shift + 1, length),
        slice(item, start + 1, length), (a, b) -> if(a = b, 1, 0))""")).withColumn("wide", F.expr(f"least({window}, size(item))"))
    equal = equal.where((F.size("item") >= PHRASE) | (F.size("item") == F.size("tokens")))
    shares = F.expr("""array_max(transform(sequence(0, greatest(length - wide, 0)),
        i -> aggregate(slice(equal, i + 1, wide), 0, (n, x) -> n + x))) / wide""")
    found = equal.select("doc_id", "text_hash", "item_id", (F.size("item") < WHOLE).alias("whole"), shares.alias("similarity"), F.expr("aggregate(equal, 0, (n, x) -> n + x)").alias("equal_words"))
    least = F.when(F.col("whole"), F.lit(1.0)).otherwise(F.lit(similarity))
    return found.where(F.col("similarity") >= least).groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max("equal_words").alias("equal_words"))


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns.

    Null and empty texts stay, and so do all documents if ``benchmark`` is empty; repeated rows are
    judged alike."""
    leaks = saved(find_leaks(documents, benchmark).select("doc_id", "text_hash").distinct(), "leaks").alias("l")
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_hash"))
    return documents.alias("d").join(_sized(leaks), same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats a benchmark passage, with the items it repeats."""
    leaks = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "similarity", "equal_words")
