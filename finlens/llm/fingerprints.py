"""Document fingerprints that keep every shingle hash below a fixed fraction.

A longer text keeps more hashes, so how much of a short text stands in a long
one can be estimated from two fingerprints, and the fingerprint of several
texts is the union of theirs. A text with no hash below the fraction keeps its
smallest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.expressions import bind, positions, words_of


def sketch(text: Column, shingle_words: int = 5, keep_one_in: int = 4) -> Column:
    """Sorted distinct hashes of the text's word shingles that fall into the lowest ``1 / keep_one_in``.

    A text of fewer words is one shingle; null, empty and wordless texts give
    an empty array.
    """
    hashed = F.transform(words_of(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))
    limit = F.lit((1 << 63) // keep_one_in)

    def shingles(w: Column) -> Column:
        count = F.when(F.size(w) > 0, F.greatest(F.size(w) - (shingle_words - 1), F.lit(1))).otherwise(0)
        # Beyond the end of a short text ``get`` gives null, which the hash skips.
        return F.transform(positions(count), lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)]), 1))

    def lowest(h: Column) -> Column:
        low = F.filter(h, lambda x: x < limit)
        smallest = F.array_compact(F.array(F.array_min(h)))
        return bind(low, lambda x: F.when(F.size(x) > 0, F.array_sort(F.array_distinct(x))).otherwise(smallest))

    return bind(bind(hashed, shingles), lowest)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two empty texts."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(a, b))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by commas."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def id_ranges(ids: DataFrame, parts: int) -> tuple[Column, list[tuple[int, int]]]:
    """Cut non-null ``doc_id`` values into about ``parts`` ranges of like size.

    Returns the number of a row's range as an expression, and for each range
    that holds rows its number and the id that follows its last one: the first
    id of the next such range, or after the last range the first id of all.
    The limits come from ids drawn by a hash, some twenty per range.
    """
    every = max(1, ids.count() // (20 * parts))
    drawn = sorted(r[0] for r in ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).distinct().collect())
    limits = sorted({drawn[len(drawn) * k // parts] for k in range(1, parts)}) if drawn else []
    # Limits lie in groups, so that a row is compared with two short lists instead of all of them.
    width = max(1, round(len(limits) ** 0.5))
    groups = [limits[k : k + width] for k in range(0, len(limits), width)]
    if groups:
        heads = F.lit([g[0] for g in groups[1:]]).cast("array<bigint>")
        below = lambda found: F.size(F.filter(found, lambda x: x <= F.col("doc_id")))
        inside = F.array(*[F.lit(g).cast("array<bigint>") for g in groups])
        part = bind(below(heads), lambda g: g * width + below(F.get(inside, g)))
    else:
        part = F.lit(0)
    # One row per range.
    firsts = sorted(map(tuple, ids.groupBy(part.alias("part")).agg(F.min("doc_id")).collect()))
    return part, [(k, following) for (k, _), (_, following) in zip(firsts, firsts[1:] + firsts[:1])]


def half_replaced(docs: DataFrame) -> DataFrame:
    """Every document beside a copy whose last half comes from the next document in ascending id order.

    Returns ``doc_id``, ``text`` (empty for null), its ``sketch``, ``edited``
    (the last floor(n / 2) characters replaced by as many, or all, from the
    start of the next document) and ``next_sketch``. The first document
    follows the last. Rows that repeat an id have the same next id; where that
    one is repeated, one of its rows is taken. Documents without an id have no
    next one, so the last half of their copy is missing.

    Texts are dealt into ranges of ids and move once; each range also gets the
    first document of the range after it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, following = id_ranges(texts.where("doc_id is not null").select("doc_id"), parts)
    # One row per range.
    border = F.broadcast(spark.createDataFrame(following, "part int, doc_id long"))
    borders = texts.join(border, "doc_id").dropDuplicates(["part"]).select("part", F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("border"))
    own = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(parts))).otherwise(part).cast("int")
    dealt = texts.select(own.alias("part"), "doc_id", "text", F.lit(False).alias("border")).union(borders).repartition("part")
    place = F.when(F.col("border"), F.lit("9223372036854775808").cast("decimal(20,0)")).otherwise(F.col("doc_id").cast("decimal(20,0)")).cast("decimal(20,0)")
    larger = Window.partitionBy("part").orderBy(F.col("place").desc()).rangeBetween(Window.unboundedPreceding, -1)
    sketched = dealt.withColumns({"place": place, "sketch": sketch(F.col("text"))})
    beside = sketched.withColumn("next", F.last(F.struct("text", "sketch")).over(larger)).where("not border")
    following_row = F.when(F.col("doc_id").isNotNull(), F.col("next"))
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 2), substring(coalesce(lent, ''), 1, length(text) div 2))")
    return (
        beside.select("doc_id", "text", "sketch", following_row["text"].alias("lent"), F.coalesce(following_row["sketch"], F.array().cast("array<long>")).alias("next_sketch"))
        .select("doc_id", "text", "sketch", edited.alias("edited"), "next_sketch")
    )
