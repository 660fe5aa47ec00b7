"""Document fingerprints: one-permutation MinHash of five-word shingles, in SQL functions only.

Every shingle is hashed once. The hash's upper bits choose a bin and each bin keeps its
smallest hash, of which the fingerprint stores the low-order bits. A bin without shingle
copies one that has its own, chosen by hash: two texts still agree in a bin with the
probability of their similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

BINS = 256
BITS = 4
# Donors that an empty bin tries one by one before it looks at all filled bins.
_DRAWN_DONORS = 14

SHINGLE_WORDS = 5
_WHITE_SPACE = r"[ \t-\r]+"
# Neighbours are found in ranges of ids; so many documents lie in one, and there are at most so many ranges.
_RANGE_DOCUMENTS = 64
_MOST_RANGES = 4096


def shingles_of(documents: DataFrame, text: Column, name: str) -> DataFrame:
    """``documents`` with the hashes of the text's shingles as a new array column.

    A text of one to four words has one shingle, a null text or one without words has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _WHITE_SPACE), "")
    hashed = documents.withColumn(name, F.transform(words, lambda word: F.xxhash64(word)))
    own = F.col(name)
    run = F.transform(own, lambda word, i: F.xxhash64(word, *(F.get(own, i + k) for k in range(1, SHINGLE_WORDS))))
    many = F.size(own) >= SHINGLE_WORDS
    short = F.when(F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(name, F.when(many, F.slice(run, 1, F.size(own) - (SHINGLE_WORDS - 1))).otherwise(short))


def _fill_empty(bins: Column) -> Column:
    """``bins`` with each empty one copied from a bin that holds a shingle of its own.

    An empty bin asks the others in a random order that is the same for all texts. The first few
    places of that order are drawn one by one; a bin that finds nothing there takes the filled bin
    with the smallest hash. Without any filled bin all stay empty.
    """
    filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: F.get(bins, j).isNotNull())

    def last_resort(i: Column, places: Column) -> Column:
        ranked = F.array_min(F.transform(places, lambda j: F.struct(F.xxhash64(i, j).alias("rank"), j.alias("place"))))
        return F.get(bins, ranked["place"])

    def drawn(i: Column, attempt: int) -> Column:
        return F.get(bins, F.pmod(F.xxhash64(i, F.lit(-attempt)), F.lit(BINS)).cast("int"))

    def fill(places: Column) -> Column:
        return F.transform(bins, lambda x, i: F.coalesce(x, *(drawn(i, k) for k in range(1, _DRAWN_DONORS + 1)), last_resort(i, places)))

    return F.get(F.transform(F.array(filled), fill), F.lit(0))


def with_fingerprint(documents: DataFrame, text: Column, name: str) -> DataFrame:
    """``documents`` with the text's fingerprint as a new column: one small number per bin, or none without words."""
    shift = 64 - (BINS - 1).bit_length()
    # The largest hash of each bin marks it as empty.
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), shift).bitwiseOR(F.lit((1 << shift) - 1)))
    hashed = shingles_of(documents, text, name)
    hashed = hashed.withColumn(name, F.sort_array(F.concat(F.col(name), ends)))
    own = F.col(name)
    smallest = F.filter(own, lambda x, i: (i == 0) | (F.shiftright(x, shift) != F.shiftright(F.get(own, i - 1), shift)))
    rest = (1 << shift) - 1
    kept = F.transform(smallest, lambda x: F.when(x.bitwiseAND(F.lit(rest)) != rest, x))
    filled = hashed.withColumn(name, kept)
    filled = filled.withColumn(name, _fill_empty(F.col(name)))
    # Bins that hold the same hash get bits of their own, so that a short text is not all or nothing.
    low = F.lit((1 << BITS) - 1)
    bits = F.transform(name, lambda x, i: F.xxhash64(x + i).bitwiseAND(low).cast("tinyint"))
    return filled.withColumn(name, F.when(F.get(name, F.lit(0)).isNotNull(), bits).otherwise(F.array().cast("array<tinyint>")))


def packed(fingerprint: Column) -> Column:
    """A fingerprint as text, one hexadecimal digit per bin; empty for a text without words."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), "")


def likeness(one: Column, two: Column) -> Column:
    """Estimated similarity of two texts, 0 to 1, without the share of bins that agree by chance.

    Two texts without words are alike, and one without words is unlike any other.
    """
    agreed = F.size(F.filter(F.zip_with(one, two, lambda x, y: x == y), lambda same: same))
    chance = 1 / (1 << BITS)
    estimate = F.greatest(F.lit(0.0), (agreed / F.lit(float(BINS)) - chance) / (1 - chance))
    empty_one, empty_two = F.size(one) == 0, F.size(two) == 0
    return F.when(empty_one & empty_two, 1.0).when(empty_one | empty_two, 0.0).otherwise(estimate)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the document that follows by descending ``doc_id``.

    The first document follows the last. Documents meet their neighbours in ranges of ids of even
    size, each of which also gets the first document of the range behind it. Rows that repeat an id
    are ordered by text; rows without id come last.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = documents.select(number.alias("id"))
    count = ids.count()
    ranges = max(1, min(_MOST_RANGES, count // _RANGE_DOCUMENTS))
    shares = [1 - i / ranges for i in range(1, ranges)]
    cuts = ids.agg(F.max("id").alias("top"), F.percentile_approx("id", shares or [0.5], 100_000).alias("cuts")).first()
    firsts = sorted({cuts["top"], *((cuts["cuts"] or []) if shares else [])} - {None}, reverse=True) or [0]
    known = F.array(*(F.lit(c) for c in firsts))

    def halve(place: Column, step: Column) -> Column:
        return F.when(F.coalesce(F.get(known, place + step) >= F.col("id"), F.lit(False)), place + step).otherwise(place)

    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))))
    rows = documents.withColumn("id", number).withColumn("range", F.aggregate(steps, F.lit(0), halve))
    is_first = F.get(known, F.col("range")) == F.col("id")
    before = F.pmod(F.col("range") - 1, F.lit(len(firsts)))
    own, lent = (F.struct(r.alias("range"), F.lit(x).alias("lent")) for r, x in ((F.col("range"), False), (before, True)))
    rows = rows.withColumn("put", F.explode(F.when(is_first, F.array(own, lent)).otherwise(F.array(own))))
    rows = rows.select(*documents.columns, "id", F.col("put.range").alias("range"), F.col("put.lent").alias("lent"))
    order = Window.partitionBy("range").orderBy("lent", F.desc("id"), "text")
    rows = rows.select("*", *(F.lead(column).over(order).alias(f"next_{column}") for column in columns))
    return rows.where("NOT lent").drop("id", "range", "lent")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited text whose second half comes from the next document.

    The last ``floor(n_chars / 2)`` characters are replaced by the first as many of the next document,
    or by all of it if it is shorter. A null text is an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts, F.col("text"), "marks"), ["text", "marks"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    start = F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int"))
    rows = rows.withColumn("text", F.concat(start, F.substring("next_text", F.lit(1), half))).drop("next_text")
    rows = with_fingerprint(rows, F.col("text"), "edited_marks")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("text", 256).alias("edited_sha256"),
        packed(F.col("marks")).alias("fingerprint"),
        packed(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the folder's documents and of their edited texts."""
    return fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
