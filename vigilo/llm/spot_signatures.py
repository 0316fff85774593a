"""Document fingerprints from the words that follow very common ones.

Wherever one of the common words below stands, it and the next content words
after it form a signature.  Boilerplate such as lists and menus has few common
words, so signatures follow the running text.  A fingerprint is the set of a
document's signatures, and two documents are as alike as their sets are by
Jaccard.  Sets are compared only where their lengths allow the likeness asked
for.  Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The commonest words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that for it was on are as with his they at be this from or by "
    "der die und das von zu mit sich des auf für ist im dem nicht ein eine als auch den "
    "le la les et des un une du que qui dans est pour pas sur au "
    "de el y los se del las por con no para es"
).split()
CHAIN = 2
SHINGLE_PERCENT = 80


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, common: list[str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """The sorted set of signature numbers of a text.

    A text with words but without a whole signature has its full wording as the
    only one; a null or blank text has none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x20.,;:!?]+", " "))
    either = "|".join(dict.fromkeys(common))
    content = rf"(?:(?:{either}) )*+[^ ]++"
    pattern = rf"(?<![^ ])(?=((?:{either})(?: {content}){{{chain}}}))[^ ]"

    def signs(words: Column) -> Column:
        found = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(words, F.lit(pattern), F.lit(1)), lambda s: F.hash(s))))
        whole = F.when(words != "", F.array(F.hash(words))).otherwise(F.array().cast("array<int>"))
        return _once(found, lambda x: F.when(F.size(x) > 0, x).otherwise(whole))

    return _once(words, signs)


def fingerprint(signs: Column) -> Column:
    """A set of signatures as one string; equal texts have equal ones."""
    return F.array_join(signs.cast("array<string>"), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard of two signature sets; 0 without counting where their lengths keep it below ``least``.  Two empty sets are equal."""
    n, m = F.size(a), F.size(b)
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when((n == 0) & (m == 0), 1.0)
        .when(F.least(n, m) < least * F.greatest(n, m), 0.0)
        .otherwise(shared / (n + m - shared))
    )


def similar_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = SHINGLE_PERCENT) -> DataFrame:
    """``(a, b, score)`` for pairs of different fingerprints alike by ``percent`` or more, each by its smallest id.

    Fingerprints are partitioned by length: one is compared within its own band
    and the next, as alike sets cannot lie further apart.  Inside a band they
    meet on the rare end of their sorted signatures.
    """
    least = percent / 100
    signs = docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("signs")).where(F.size("signs") > 0)
    signs = signs.groupBy("signs").agg(F.min("id").alias("id")).where("id IS NOT NULL")
    n = F.size("signs")
    lead = F.slice("signs", 1, (n - F.ceil(n * least) + 1).cast("int"))
    band = F.floor(F.log(n.cast("double")) / F.log(F.lit(1 / least)) + 1e-9)
    rows = signs.select("id", "signs", band.alias("band"))
    keys = signs.select("id", n.alias("n"), band.alias("band"), F.explode(lead).alias("sign"))
    near = keys.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    a, b = near.alias("a"), keys.alias("b")
    match = (F.col("a.band") == F.col("b.band")) & (F.col("a.sign") == F.col("b.sign")) & (F.col("a.id") != F.col("b.id"))
    fits = F.least("a.n", "b.n") >= least * F.greatest("a.n", "b.n")
    pairs = a.join(b, match & fits).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    left, right = rows.select(F.col("id").alias("a"), F.col("signs").alias("x")), rows.select(F.col("id").alias("b"), F.col("signs").alias("y"))
    scored = pairs.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("x"), F.col("y"), least).alias("score"))
    return scored.where(F.col("score") >= least)
