"""Near-duplicate detection over term sets with MinHash and banding.

Exact Jaccard over all pairs is quadratic.  MinHash signatures estimate
Jaccard similarity; documents whose signatures agree on a whole band of
rows land in the same bucket and become candidates, and every candidate is
then verified with the exact Jaccard value, so no false pair is reported.
With ``bands * rows`` hash functions the chance that a pair of
similarity ``s`` becomes a candidate is ``1 - (1 - s**rows)**bands``.

Documents with identical term sets are collapsed to one representative
before hashing, so repeated texts do not flood buckets; their mutual pairs
(Jaccard 1) are produced directly from the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recall_at(similarity: float, bands: int, rows: int) -> float:
    """Probability that a pair of the given Jaccard similarity becomes a candidate."""
    return 1.0 - (1.0 - similarity ** rows) ** bands


def minhash_signature(terms, num_hashes: int):
    """Array of ``num_hashes`` minimum hashes of a term array (JVM-side)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(terms, lambda t: F.xxhash64(t, i))))


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter.cast("double") / union.cast("double")


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 20,
                         rows: int = 6) -> DataFrame:
    """Pairs ``(a, b, jaccard)`` with ``a < b`` and exact Jaccard >= ``threshold``.

    ``docs(doc, terms)`` holds one row per document and its distinct terms.
    Recall at the threshold is ``recall_at(threshold, bands, rows)``
    (0.998 with the defaults at 0.8); precision is exact.
    """
    sets = docs.select("doc", F.array_sort(F.array_distinct("terms")).alias("terms"))
    sets = sets.withColumn("__set_key", F.sha2(F.array_join("terms", "\u0001"), 256))
    groups = sets.groupBy("__set_key").agg(F.min("doc").alias("rep"),
                                           F.first("terms").alias("terms"))
    members = sets.select("__set_key", "doc")

    sig = groups.select("rep", "terms",
                        minhash_signature(F.col("terms"), bands * rows).alias("sig"))
    banded = sig.select(
        "rep", "terms",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
        .alias("band", "bucket"))
    left = banded.select(F.col("rep").alias("ra"), "band", "bucket")
    right = banded.select(F.col("rep").alias("rb"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"]).where(F.col("ra") < F.col("rb"))
                  .select("ra", "rb").distinct())
    terms_a = groups.select(F.col("rep").alias("ra"), F.col("terms").alias("ta"),
                            F.col("__set_key").alias("ka"))
    terms_b = groups.select(F.col("rep").alias("rb"), F.col("terms").alias("tb"),
                            F.col("__set_key").alias("kb"))
    verified = (candidates.join(terms_a, "ra").join(terms_b, "rb")
                .select("ka", "kb", jaccard(F.col("ta"), F.col("tb")).alias("jaccard"))
                .where(F.col("jaccard") >= threshold))
    # Expand representatives to every document of their identical-set groups.
    ma = members.select(F.col("__set_key").alias("ka"), F.col("doc").alias("da"))
    mb = members.select(F.col("__set_key").alias("kb"), F.col("doc").alias("db"))
    across = (verified.join(ma, "ka").join(mb, "kb")
              .select(F.least("da", "db").alias("a"), F.greatest("da", "db").alias("b"),
                      "jaccard"))
    within = (ma.join(ma.select(F.col("ka"), F.col("da").alias("db")), "ka")
              .where(F.col("da") < F.col("db"))
              .select(F.col("da").alias("a"), F.col("db").alias("b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def char_ngrams(text, n: int = 3):
    """Distinct character n-grams of a text padded with one space on each side."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    count = F.greatest(F.length(padded) - n + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count),
                                        lambda i: F.substring(padded, i, n)))


def _bands(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    sig = docs.select("doc", minhash_signature(F.col("terms"), bands * rows).alias("sig"))
    return sig.select(
        "doc",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
        .alias("band", "bucket"))


def best_matches(left: DataFrame, right: DataFrame, threshold: float = 0.5, bands: int = 25,
                 rows: int = 3) -> DataFrame:
    """For each term set of ``left(terms)`` the most similar one of ``right(terms, label)``.

    Returns ``(terms, label, jaccard)`` for sets whose best exact Jaccard
    reaches ``threshold``; of equally similar sets the smallest label counts.
    Terms must be distinct and sorted.  Recall is that of ``similar_across``.

    Each distinct set is compared once, sets that occur on both sides not at
    all.  Candidates are scored where their bands meet and reduced to one row
    for each set before any shuffle, so that they are never stored.
    """
    # Few bytes, much work: a fixed number of partitions keeps them from being merged into one task.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = right.repartition(parts, "terms").groupBy("terms").agg(F.min("label").alias("label"))
    sets = left.select("terms").distinct().join(labels, "terms", "left")
    equal = sets.where(F.col("label").isNotNull()).withColumn("jaccard", F.lit(1.0))
    seeking = sets.where(F.col("label").isNull()).select(F.col("terms").alias("doc"), "terms")
    known = labels.select(F.struct("terms", "label").alias("doc"), "terms")
    near = (_bands(seeking, bands, rows).withColumnRenamed("doc", "terms")
            .join(_bands(known, bands, rows).withColumnRenamed("doc", "known"), ["band", "bucket"]))
    sizes = F.size("terms"), F.size("known.terms")
    near = (near.where(F.least(*sizes) >= threshold * F.greatest(*sizes))
            .select("terms", "known.label", jaccard(F.col("terms"), F.col("known.terms")).alias("jaccard"))
            .where(F.col("jaccard") >= threshold)
            .groupBy("terms").agg(F.min(F.struct((-F.col("jaccard")).alias("distance"), "label")).alias("best"))
            .select("terms", "best.label", (-F.col("best.distance")).alias("jaccard")))
    return equal.unionByName(near)


def similar_across(left: DataFrame, right: DataFrame, threshold: float = 0.5,
                   bands: int = 25, rows: int = 3) -> DataFrame:
    """Pairs ``(left_doc, right_doc, jaccard)`` across two collections with
    exact Jaccard >= ``threshold``, found through shared MinHash bands.

    Both inputs hold ``(doc, terms)``; recall at the threshold is
    ``recall_at(threshold, bands, rows)`` (0.96 at 0.5 with the defaults).
    """
    lb = _bands(left, bands, rows).withColumnRenamed("doc", "left_doc")
    rb = _bands(right, bands, rows).withColumnRenamed("doc", "right_doc")
    candidates = lb.join(rb, ["band", "bucket"]).select("left_doc", "right_doc").distinct()
    lt = left.select(F.col("doc").alias("left_doc"), F.col("terms").alias("lt"))
    rt = right.select(F.col("doc").alias("right_doc"), F.col("terms").alias("rt"))
    return (candidates.join(lt, "left_doc").join(rt, "right_doc")
            .select("left_doc", "right_doc", jaccard(F.col("lt"), F.col("rt")).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))
