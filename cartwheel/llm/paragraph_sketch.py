"""Fingerprint texts by a sketch of their paragraphs that tells two versions apart.

The sketch is an invertible Bloom lookup table: each paragraph's digest is added
to one cell in each of three tables; a cell keeps a count, the XOR of its digests
and the XOR of their check values. Subtracting two sketches cell by cell cancels
everything the versions share. A cell left with one digest names it; taking that
digest out of its other cells frees further ones, until all differing paragraphs
are known. If some cells stay mixed, the pair is compared again with larger
tables. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, stored

# Line feeds end a paragraph; so do sentence ends, which cut long running text.
PARAGRAPH_END = r"(?<=[.!?])\s+|\n+"
TABLES = 3
# Attempts at a comparison: cells per table for a paragraph that may differ, and rounds of recovery. Empty cells are not
# stored, so large tables cost little, and most digests are alone in one of their cells from the start.
ATTEMPTS = ((12.0, 1), (1.2, 5), (3.0, 5))
# Comparisons per document: 0 with its edited text, 1 with the next document.
PAIRS = 2
# Cells per table of the fingerprint that is returned.
PRINT_CELLS = 4
# Neighbouring ids whose texts are paired in one task.
IDS_PER_BUCKET = 1024
# Documents whose cells are added up in one task, so that they fit its memory.
COMPARED_PER_TASK = 2048


def paragraph_digests(text: Column) -> Column:
    """The set of a text's paragraph digests; an empty text has none."""
    pieces = F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(11))


def slot(digest: Column, table: int, cells: Column) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(table)), cells)


def placed(digest: Column, sign: Column, cells: Column) -> list[Column]:
    """The cell entries that add (or, with the opposite sign, take away) a digest.

    A cell's number holds its place and, in the last two bits, its table.
    """
    return [F.struct((slot(digest, t, cells) * 4 + t).alias("cell"), sign.alias("n"), digest.alias("key"), check(digest).alias("check"))
            for t in range(TABLES)]


def summed(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Add entries up by cell and leave out cells that cancel."""
    cells = entries.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    return cells.filter("n != 0 or key != 0 or check != 0")


# Recovered digests stay as rows of their own; none has a cell number of table 3 otherwise.
RECOVERED = 3


def in_table(table: int) -> Column:
    return F.col("cell").bitwiseAND(3) == table


def peel(cells: DataFrame, keys: list[str], rounds: int) -> DataFrame:
    """Recover digests from subtracted cells. The last of ``keys`` holds the size of the tables.

    One step looks at one table only, where a digest has a single cell, so that
    none is taken out twice.
    """
    def step(cells: DataFrame, table: int) -> DataFrame:
        alone = in_table(table) & F.col("n").isin(1, -1) & (F.col("check") == check(F.col("key")))
        own = F.struct(*[F.col(c) for c in ("cell", "n", "key", "check")])
        found = F.struct(F.col("key").bitwiseOR(RECOVERED).alias("cell"), F.col("n"), F.col("key"), F.col("check"))
        taken = placed(F.col("key"), -F.col("n"), table_size(F.col(keys[-1])))
        del taken[table]   # its own cell is empty without it
        rows = F.when(alone, F.array(found, *taken)).otherwise(F.array(own))
        return summed(cells.select(*keys, F.explode(rows).alias("e")).select(*keys, "e.*"), keys)

    return reduce(step, [t for _ in range(rounds) for t in range(TABLES)], cells)


def table_size(sketch: Column) -> Column:
    return F.floor(sketch / PAIRS)


def compare(prints: DataFrame, id_col: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Number of paragraphs that only one side of each pair has: id, pair, differing.

    ``prints`` holds id and digest arrays, ``pairs`` names the arrays to compare,
    PAIRS of them. Rows are dealt by id once for each table size, and only those
    that the smaller tables left open; every sum is within an id and moves no rows.
    A sketch's number holds its size and pair.
    """
    keys, done, mixed = [id_col, "sketch"], [], None
    tasks = prints.count() // COMPARED_PER_TASK + 1
    for attempt, (room, rounds) in enumerate(ATTEMPTS):
        rows = prints if mixed is None else prints.join(mixed.select(id_col).distinct(), id_col, "left_semi")
        sides = [F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(pairs)]
        rows = rows.repartition(tasks, id_col) if mixed is None else rows.repartition(id_col)
        left = rows.select(id_col, F.explode(F.array(*sides)).alias("p")).select(id_col, "p.*")
        left = left if mixed is None else left.join(mixed, [id_col, "pair"], "left_semi")
        cells = F.ceil((F.size("a") + F.size("b")) * room).cast("long") + 4 * (attempt + 1)
        sides = F.concat(F.transform("a", lambda d: F.struct(d.alias("d"), F.lit(1).cast("long").alias("n"))),
                         F.transform("b", lambda d: F.struct(d.alias("d"), F.lit(-1).cast("long").alias("n"))))
        digests = left.select(id_col, (cells * PAIRS + F.col("pair")).alias("sketch"), F.explode(sides).alias("s"))
        entries = digests.select(*keys, F.explode(F.array(*placed(F.col("s.d"), F.col("s.n"), table_size(F.col("sketch"))))).alias("e")).select(*keys, "e.*")
        result = peel(summed(entries, keys), keys, rounds).groupBy(id_col, (F.col("sketch") % PAIRS).cast("int").alias("pair")).agg(
            F.count(F.when(in_table(RECOVERED), 1)).alias("differing"), F.max((~in_table(RECOVERED)).cast("int")).alias("mixed"))
        result = stored(result, "sketch-differences")
        done.append(result.filter("mixed = 0" if attempt + 1 < len(ATTEMPTS) else "true").select(id_col, "pair", "differing"))
        mixed = stored(result.filter("mixed = 1").select(id_col, "pair"), "sketch-mixed")
    return reduce(DataFrame.unionByName, done)


def fingerprint(digests: Column) -> Column:
    """A fixed-size sketch as text: count, digests and check values of each cell in hexadecimal."""
    def cell(table: int, place: int) -> Column:
        held = F.filter(digests, lambda d: slot(d, table, F.lit(PRINT_CELLS)) == place)
        return F.concat_ws(".", F.hex(F.size(held)), F.hex(F.aggregate(held, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))))
    return F.concat_ws("-", *[cell(t, i) for t in range(TABLES) for i in range(PRINT_CELLS)])


def with_next(docs: DataFrame) -> DataFrame:
    """Add each document's successor in descending id order; the first follows the last.

    Ids are cut into ranges; every range also gets a copy of the first document
    of the range after it, so that each pairs its own documents. Texts are dealt
    out once, by range; the first ids of the ranges go to them.
    """
    ids = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    low, high, total = ids["low"] or 0, ids["high"] or 0, ids["n"]
    width = max(1, (high - low + 1) * IDS_PER_BUCKET // max(total, 1))
    docs = docs.withColumn("bucket", F.floor((F.lit(high) - F.col("doc_id")) / width))
    heads = docs.groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))
    before = F.lag("bucket").over(Window.orderBy("bucket"))  # one small row per range
    last = F.max("bucket").over(Window.partitionBy())
    heads = heads.select("doc_id", F.coalesce(before, last).alias("into"))
    guests = docs.join(F.broadcast(heads), "doc_id").select("doc_id", "text", F.col("into").alias("bucket"), F.lit(1).alias("guest"))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"), "text")
    both = docs.select("doc_id", "text", "bucket", F.lit(0).alias("guest")).unionByName(guests)
    both = both.withColumn("again", F.lag("doc_id").over(order).eqNullSafe(F.col("doc_id")) & (F.lag("guest").over(order) == F.col("guest")))
    both = both.filter(~F.coalesce("again", F.lit(False))).drop("again")   # of rows that repeat an id one stays
    return both.withColumn("next_text", F.lead("text").over(order)).filter("guest = 0").select("doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and a half-replaced version of it, and measure both likenesses.

    The edited text has the last half of its code points replaced by as many
    from the start of the next document, in descending id order. Likeness is the
    share of common paragraphs among all of both texts; two empty texts are
    alike (1). Null texts count as empty. Ids are integers; rows that repeat an
    id are reduced to one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paired = with_next(texts)
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (length - half).cast("int")), F.substring("next_text", F.lit(1), half))
    paired = paired.select("doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
    prints = stored(paired.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed"),
        paragraph_digests(F.col("next_text")).alias("next")), "paragraphs")
    digests = prints.select("doc_id", "own", "changed", "next")
    differing = compare(digests, "doc_id", [("own", "changed"), ("own", "next")]).groupBy("doc_id").agg(
        *[F.sum(F.when(F.col("pair") == i, F.col("differing"))).alias(f"d_{pair}") for i, pair in enumerate(("edited", "next"))])

    def likeness(other: str, pair: str) -> Column:
        both, apart = F.size("own") + F.size(other), F.coalesce(F.col(f"d_{pair}"), F.lit(0))
        return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))  # common over all: (s - d) / 2 over (s + d) / 2

    return prints.join(differing, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness("changed", "edited").alias("near_edited"), likeness("next", "next").alias("near_next"))


def edit_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Paragraph fingerprints of every document and its edited version, with their likeness."""
    return fingerprint_edits(documents(spark, base))
