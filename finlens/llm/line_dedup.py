"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the lines' words. Each line's words are
ordered by rarity; lines that are similar enough must share one of their first
few words, so only those are matched. Lengths, the shared word's position and
parity bitmaps of the words then rule out most pairs without losing any, and
the rest are compared word by word.

Lines of the same words form one class. Before the join, each class is compared
with the earliest ones that share two of its rarer words, which settles most
repeats. A settled class needs no further match, so a passage with very many
variants makes few pairs.

Words are hashed to 64 bits, for whole columns of texts at once. Texts are read
again wherever lines are compared, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlens.llm.expressions import bind, free_name, positions
from finlens.llm.pieces import _spread
from finlens.llm.tables import in_map, join_small, map_of, written
from finlens.llm.text_spans import flat_bytes, hash_runs, mix, row_groups, word_runs
from finlens.session import ship_package

#: Word frequencies are counted in this many hashed groups, whatever the size of the vocabulary.
GROUPS = 1 << 22
#: Counts travel in blocks of so many groups.
_BLOCK = 1 << 12
_BITS = np.uint64(63)
#: Words fall into so many kinds by hash; a line's marks combine a rather rare word of two kinds each.
_KINDS = 3


class Lines:
    """The lines with words of a column of texts: hashed words in text order, each line's row, number and class."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        starts, ends, first = word_runs(data, offsets)
        self.words = hash_runs(data, starts, ends)
        breaks = np.cumsum(data == ord("\n"), dtype=np.int32)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
        passed = breaks[starts]
        # Words come in text order, so a line begins wherever the row or the count of line feeds changes.
        begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(passed, prepend=-1) != 0)) if len(row) else np.empty(0, np.int64)
        self.first = np.append(begins, len(row))
        self.row = row[begins]
        start = offsets[self.row]
        self.number = passed[begins] - np.where(start > 0, breaks[start - 1], 0).astype(np.int32) if len(begins) else row[begins]
        self.sets = mix(np.add.reduceat(mix(self.words), begins)) if len(begins) else self.words

    def by_rarity(self, lines: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words of the given lines from rare to frequent, their rarity classes, and each line's first."""
        size = np.diff(self.first)[lines]
        line = np.repeat(np.arange(len(lines)), size)
        words = self.words[_spread(self.first[lines], size)]
        rarity = classes[(words & np.uint64(GROUPS - 1)).astype(np.int64)]
        order = np.argsort((rarity.astype(np.uint64) << np.uint64(56)) | (words >> np.uint64(8)), kind="stable")
        order = order[np.argsort(line[order].astype(np.int32), kind="stable")]
        words, line, rarity = words[order], line[order], rarity[order]
        kept = np.ones(len(words), dtype=bool)
        kept[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        return words[kept], rarity[kept], np.searchsorted(line[kept], np.arange(len(lines) + 1))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, lines, sets) of every document, then the task's word counts as (block, counts)."""
    counts = np.zeros(GROUPS, np.int64)
    names = ["doc_id", "lines", "sets", "block", "counts"]
    for batch in row_groups(batches):
        found, rows = Lines(batch.column("text")), batch.num_rows
        np.add.at(counts, (found.words & np.uint64(GROUPS - 1)).astype(np.int64), 1)
        begin = pa.array(np.searchsorted(found.row, np.arange(rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(begin, pa.array(v)) for v in (found.number, found.sets.view(np.int64))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists, pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names=names)
    blocks = counts.reshape(-1, _BLOCK)
    some = np.flatnonzero(blocks.any(axis=1))
    none = [pa.nulls(len(some), t) for t in (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays([*none, pa.array(some.astype(np.int32)), pa.array([blocks[b].tobytes() for b in some], pa.binary())], names=names)


def _rarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The class of every word group of a block from the counts of all tasks; all rows of a block come to one task.

    There are eight classes per doubling of the count; words that occur once have class 0.
    """
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    classes = [np.minimum(255, np.log2(np.maximum(n, 1)) * 8).astype(np.uint8).tobytes() for n in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(classes, pa.binary())], names=["block", "classes"])


def _word_classes(scan: DataFrame) -> np.ndarray:
    """The rarity class of every word group; a byte each reaches the driver."""
    out = np.zeros((GROUPS // _BLOCK, _BLOCK), np.uint8)
    counts = scan.where("block is not null").select("block", "counts").repartition("block")
    for row in counts.mapInArrow(_rarity, "block int, classes binary").toLocalIterator():
        out[row["block"]] = np.frombuffer(row["classes"], np.uint8)
    return out.ravel()


def _parities(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two bitmaps of each line: which of 128 groups hold an odd number of its distinct words."""
    bit, half = np.uint64(1) << (words & _BITS), (words >> np.uint64(6)) & np.uint64(1)
    return [np.bitwise_xor.reduceat(bit * (half == h), first[:-1]) for h in (0, 1)]


def _marks(words: np.ndarray, rarity: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of two words each, one row per line; ``words`` go from rare to frequent.

    Of each kind, the word with the smallest hash in the rarer half of the line
    is taken. Near copies mostly agree on it, however rare the words are that
    set a copy apart, and unrelated lines hardly ever agree on two. Words that
    occur once in the corpus are passed over; 0 stands for no mark.
    """
    size, none = np.diff(first), np.uint64(0xFFFFFFFFFFFFFFFF)
    at = np.arange(len(words)) - np.repeat(first[:-1], size)
    usable = (rarity > 0) & (2 * at < np.repeat(size, size) + 6)
    kind, order = (words >> np.uint64(40)) % np.uint64(_KINDS), mix(words)
    least = [np.minimum.reduceat(np.where(usable & (kind == k), order, none), first[:-1]) for k in range(_KINDS)]
    pairs = [(least[k], least[(k + 1) % _KINDS]) for k in range(_KINDS)]
    return np.stack([np.where((a != none) & (b != none), mix(a + mix(b)), np.uint64(0)) for a, b in pairs], axis=1)


def _details(classes, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            found = Lines(batch.column("text"))
            if not len(found.sets):
                continue
            # Of a batch's equal lines, the earliest of the smallest id is enough.
            ids = batch.column("doc_id").to_numpy()[found.row]
            order = np.lexsort((found.number, ids, found.sets))
            lines = np.sort(order[np.diff(found.sets[order], prepend=~found.sets[order[:1]]) != 0])
            words, rarity, first = found.by_rarity(lines, classes.value)
            n = np.diff(first)
            # A line has to share one of its so many rarest words with any line similar enough.
            size = n - (n * percent + 99) // 100 + 1
            at = _spread(first[:-1], size)
            # A word that occurs once in the corpus is shared with no line; 0 holds its place. Half of each hash is enough to find pairs.
            prefix = np.where(rarity[at] == 0, np.uint64(0), (words[at] >> np.uint64(32)) | np.uint64(1)).astype(np.uint32).view(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(prefix))
            marks = pa.array(_marks(words, rarity, first).view(np.int64).ravel())
            marks = pa.ListArray.from_arrays(pa.array(np.arange(0, len(marks) + 1, _KINDS, dtype=np.int32)), marks)
            columns = [found.sets[lines], ids[lines], found.number[lines], n.astype(np.int32), *_parities(words, first)]
            columns = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
            yield pa.RecordBatch.from_arrays([*columns, marks, prefix], names=["set", "doc_id", "line_no", "n", "even", "odd", "marks", "prefix"])

    return run


def _wanted_words(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches):
            found = Lines(batch.column("text"))
            lines = np.flatnonzero(in_map(wanted.value, found.sets))
            size = np.diff(found.first)[lines]
            words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(found.words[_spread(found.first[lines], size)].view(np.int64)))
            ids = pa.array(batch.column("doc_id").to_numpy()[found.row[lines]])
            yield pa.RecordBatch.from_arrays([pa.array(found.sets[lines].view(np.int64)), ids, pa.array(found.number[lines]), words], names=["set", "doc_id", "line_no", "words"])

    return run


def _overlap_needed(n: Column, m: Column, percent: int) -> Column:
    """Fewest shared words of sets of sizes n and m at this similarity."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether two classes can be similar enough, by size and parities."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    need = _overlap_needed(n, m, percent)
    unequal = sum(F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in ("even", "odd"))
    return (F.least(n, m) >= need) & (unequal <= n + m - 2 * need)


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows of numbers partitioned by ``key``, without those where it is 0.

    None of the columns can be null. As Spark knows that, it adds no null
    checks to single branches, and all branches read the same shuffle.
    """
    return rows.select(*(F.coalesce(c, F.lit(0)).alias(c) for c in rows.columns)).where(F.col(key) != 0).repartition(key)


def _later_of_similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of every pair (a, b) of classes that are similar, the one that appears later, as ``set``."""
    wanted = texts.sparkSession.sparkContext.broadcast(map_of(pairs.select(F.explode(F.array("a", "b")))))
    found = texts.mapInArrow(_wanted_words(wanted), "set long, doc_id long, line_no int, words array<long>")
    lines = written(found.groupBy("set").agg(F.min(F.struct("doc_id", "line_no", "words")).alias("first")), "lines")
    left, right = (lines.select(F.col("set").alias(k), F.struct("first.doc_id", "first.line_no").alias(f"place_{k}"), F.array_distinct("first.words").alias(f"words_{k}")) for k in "ab")
    both = F.size(F.array_intersect("words_a", "words_b"))
    similar = both * 100 >= (F.size("words_a") + F.size("words_b") - both) * percent
    return pairs.join(left, "a").join(right, "b").where(similar).select(F.when(F.col("place_a") < F.col("place_b"), F.col("b")).otherwise(F.col("a")).alias("set")).distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that repeat an earlier one: (doc_id, repeated), the numbers of such lines per document.

    Lines are the text between line feeds, words are split at ASCII white
    space and lower-cased. Two lines match if the Jaccard similarity of their
    word sets is at least ``percent`` / 100. Order is by doc_id, then line.
    Lines without words never match. Rows without an id are left out, and
    rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scan = written(texts.mapInArrow(_scan, "doc_id long, lines array<int>, sets array<long>, block int, counts binary"), "line_sets")
    shape = "set long, doc_id long, line_no int, n int, even long, odd long, marks array<long>, prefix array<int>"
    details = texts.mapInArrow(_details(spark.sparkContext.broadcast(_word_classes(scan)), percent), shape)
    # One line, the earliest, stands for its class.
    firsts = written(details.groupBy("set").agg(F.min(F.struct("doc_id", "line_no", "n", "even", "odd", "marks", "prefix")).alias("first")).select("set", "first.*"), "firsts")

    marks = _dealt(firsts.select("set", "doc_id", "n", "even", "odd", F.explode("marks").alias("mark")), "mark")
    earliest = [F.min_by(c, "doc_id").alias(c) for c in ("set", "n", "even", "odd")] + [F.min("doc_id").alias("doc_id")]
    heads = marks.groupBy("mark").agg(*earliest, F.count("*").alias("lines")).where("lines > 1")
    near = marks.alias("x").join(heads.alias("y"), (F.col("x.mark") == F.col("y.mark")) & (F.col("x.set") != F.col("y.set")) & (F.col("y.doc_id") <= F.col("x.doc_id")) & _may_match("x", "y", percent))
    settled = written(_later_of_similar(written(near.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), "pairs"), texts, percent), "settled")

    flagged = join_small(firsts, settled.withColumn("settled", F.lit(True)), "set", "left").withColumn("open", F.col("settled").isNull())
    # Size, position and whether the line is open travel as one number.
    packed = flagged.select("set", "doc_id", "even", "odd", F.expr("n * 4294967296 + int(open)").alias("info"), "prefix", F.posexplode("prefix").alias("at", "word"))
    before = F.when(F.col("at") > 0, F.get("prefix", F.col("at") - 1))
    dealt = _dealt(packed.select("word", before.alias("before"), "set", "doc_id", "even", "odd", (F.col("info") + F.col("at") * 2).alias("info")), "word")
    rows = dealt.select("word", "before", "set", "doc_id", "even", "odd", F.shiftright("info", 32).cast("int").alias("n"), F.shiftright(F.col("info").bitwiseAND(F.lit((1 << 32) - 1)), 1).cast("int").alias("at"), F.when(F.col("info") % 2 == 1, F.col("doc_id")).otherwise(F.lit(-(1 << 63))).alias("until"))
    x, y = rows.alias("x"), rows.alias("y")
    # Only an open line still needs an earlier match, which may be any line. Lines of one document are put in order when they are compared.
    # This is asked of both sides at once, so that they stay alike and share one shuffle.
    earlier = (F.col("y.doc_id") <= F.col("x.until")) & (F.col("x.set") != F.col("y.set"))
    rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    # Lines that share the word before this one as well have met there.
    new = (F.col("x.before") != F.col("y.before")) | (F.col("x.before") == 0)
    matches = x.join(y, (F.col("x.word") == F.col("y.word")) & earlier & new & _may_match("x", "y", percent) & (rest >= _overlap_needed(F.col("x.n"), F.col("y.n"), percent)))
    later = _later_of_similar(written(matches.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), "pairs"), texts, percent)
    gone = settled.union(later).distinct().withColumn("gone", F.lit(True))

    first = join_small(firsts.select("set", F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_line")), gone, "set", "left")
    lines = scan.where("block is null").select("doc_id", F.explode(F.arrays_zip("lines", "sets")).alias("x")).select("doc_id", F.col("x.lines").alias("line_no"), F.col("x.sets").alias("set"))
    repeats = lines.join(first, "set").where("gone or doc_id != first_doc or line_no != first_line")
    return repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and ``n_removed``, how many those are.

    ``n_removed`` replaces a column of that name; all other columns and rows
    stay. A text that loses all its lines becomes empty, a null text stays
    null. See ``repeated_lines`` for what counts as a repeat.
    """
    docs = docs.drop("n_removed")
    key, found = free_name(docs, "id"), free_name(docs, "repeated")
    repeats = repeated_lines(docs, percent).withColumnsRenamed({"doc_id": key, "repeated": found})
    joined = join_small(docs.withColumn(key, F.col("doc_id").cast("long")), repeats, key, "left")
    left = bind(F.split("text", "\n"), lambda x: F.array_join(F.transform(F.array_except(positions(F.size(x)), found), lambda i: F.get(x, i)), "\n"))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(left)
    return joined.withColumns({"text": text, "n_removed": F.coalesce(F.size(found), F.lit(0))}).drop(key, found)
