"""Find licence notices in documents with MinHash bands over windows and exact containment.

Texts are cut into windows of eight words, every fourth word beginning one. A window's bands are the
smallest hashes of its word pairs under different permutations. A notice's own windows begin at
every word, so a notice standing in a document has a window with the same word pairs, or, if it is
shorter than a window, one that holds all its pairs. With eight bands, a window that shares 57 % of
its pairs with a notice of five words meets it in at least one band with a probability over 99.8 %. Notices
of 40 words or more have to be met in as many bands as one window has, since common word pairs alone
would tie them to most texts.
Notices met this way are then verified: 80 % of their five-word shingles must be in the document.
Only DataFrame functions are used.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import save

WINDOW, STRIDE, SHINGLE, BANDS = 8, 4, 5, 8
#: From this many words on, a notice that is 80 % there leaves a whole window of the text unchanged.
LONG = 40

#: Licence identifiers with short notices, standard headers and licence texts by which works name them.
NOTICES = [
    tuple(line.split("\t")) for line in
    files("orderlens.llm").joinpath("license_notices.tsv").read_text("utf-8").splitlines()[1:]
]


def default_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _words(text: F.Column) -> F.Column:
    """Hashes of the lower-cased words, which are runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _ngrams(words: F.Column, size: int) -> F.Column:
    """Hashes of every ``size`` words in a row; none when there are fewer."""
    runs = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(runs, lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def _bands(pairs: F.Column, stride: int) -> F.Column:
    """The bands of every window over the word pairs, each with the band's number in its lowest bits."""
    width = WINDOW - 1
    begins = F.sequence(F.lit(1), F.greatest(F.size(pairs) - width + stride, F.lit(1)), F.lit(stride))
    # Each mask permutes the hashes; masks differ in their highest bits, so different pairs come out smallest.
    masks = [(k << 61 | 0x1B873593CC9E2D51 >> 3) - (1 << 64 if k > 3 else 0) for k in range(BANDS)]

    def smallest(window: F.Column, band: int) -> F.Column:
        least = F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(masks[band]))))
        return least.bitwiseAND(F.lit(-BANDS)).bitwiseOR(F.lit(band))

    windows = F.transform(begins, lambda i: F.slice(pairs, i, width))
    return F.array_distinct(F.flatten(F.transform(windows, lambda w: F.array(*(smallest(w, b) for b in range(BANDS))))))


def scan_licenses(
    docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_share: float = 0.8
) -> DataFrame:
    """One row per document and licence found in it: the id, ``license`` and ``share``, the part of its notice found.

    ``notices`` has ``license`` and ``notice``; notices under five words are never found. A document may
    have several licences. One is left out if all that is found of it belongs to what is found of another
    licence, as with versions whose headers differ in a number. Null and empty texts have no licence, long
    ones are read whole, and an empty table gives none. Rows repeated under one id give one result, and a
    null id is kept as an id. Other columns are ignored.
    """
    # Arrays that lambdas look into are columns of their own, computed once per row. No filter may stand
    # on what is made from them, explode's own included: pushed down, it would compute them per element.
    known = notices.select("license", "notice", _words(F.col("notice")).alias("words"))
    known = known.withColumns({"wanted": _ngrams(F.col("words"), SHINGLE), "pairs": _ngrams(F.col("words"), 2)})
    needed = F.when(F.size("words") >= LONG, BANDS).otherwise(1).alias("needed")
    known = known.select("license", "notice", needed, F.array_distinct("wanted").alias("wanted"), _bands(F.col("pairs"), 1).alias("bands"))
    known = save(known, "license-notices").where(F.size("wanted") > 0)  # its file size tells Spark whether to broadcast it
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pairs = texts.select("id", _words(F.col("text")).alias("words")).select("id", _ngrams(F.col("words"), 2).alias("pairs"))
    bands = pairs.select("id", F.explode_outer(_bands(F.col("pairs"), STRIDE)).alias("band"))
    met = bands.join(known.select("license", "notice", "needed", F.explode("bands").alias("band")).distinct(), "band")
    met = met.groupBy(F.col("id").alias("met_id"), "license", "notice", "needed").count().where("count >= needed")
    met = save(met.select("met_id", "license", "notice"), "license-candidates")
    met = met.join(known.select("license", "notice", "wanted"), ["license", "notice"])
    shingled = texts.join(met, F.col("id").eqNullSafe(F.col("met_id"))).withColumn("words", _words(F.col("text")))
    shingled = shingled.withColumn("have", _ngrams(F.col("words"), SHINGLE))
    shingled = shingled.withColumn("matched", F.array_intersect("wanted", "have"))
    found = shingled.select("id", "license", "notice", "matched", (F.size("matched") / F.size("wanted")).alias("share"))
    found = found.groupBy("id", "license", "notice").agg(F.max(F.struct("share", "matched")).alias("best"))
    found = save(found.select("id", "license", "best.*").where(F.col("share") >= least_share), "licenses-found")
    other = found.select(F.col("id").alias("_id"), F.col("license").alias("_license"), F.col("matched").alias("_matched"))
    within = (F.size("matched") < F.size("_matched")) & (F.size(F.array_except("matched", "_matched")) == 0)
    own = found.join(other, F.col("id").eqNullSafe(F.col("_id")) & (F.col("license") != F.col("_license")) & within, "left_anti")
    return own.groupBy(F.col("id").alias(id_col), "license").agg(F.max("share").alias("share"))
