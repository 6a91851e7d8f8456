"""URL filter: allow and block rules, and boosted trees for the URLs without a rule.

The trees see only lexical features of a URL (lengths, depth, digit share,
entropy, parameters) and statistics of its host's suffix. They learn from
labelled URLs; ``label_by_terms`` makes such labels where nobody has judged
URLs by hand, from the words that unwanted sites carry in their host names.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm.tables import read_corpus, stored

# Host and path of a rule, and what it says of matching URLs.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words in host names of gambling, pharmacy, adult, advertising and spam sites.
UNWANTED_TERMS = ("ads", "adult", "bets", "betting", "casino", "loans", "pills", "poker", "porn", "spam", "viagra", "xxx")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both empty without ``://`` or for NULL."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return urls.withColumn("_rest", rest).withColumns({
        "host": F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1),
    }).drop("_rest")


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (struct of its length, text and verdict) that fits host and path, or NULL."""
    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")

    found = [F.when(fits(r), F.struct(F.lit(len(r)).alias("length"), F.lit(r).alias("rule"), F.lit(v).alias("verdict")))
             for r, v in rules.items()]
    return F.greatest(*found, F.lit(None), F.lit(None)) if found else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")


def _count(pattern: str, text: str = "url") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("double")


def lexical_features() -> Column:
    """Array of features of the columns url and host."""
    size = F.greatest(F.length("url"), F.lit(1)).cast("double")
    letters = F.split(F.coalesce("url", F.lit("")), "")
    entropy = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, x: total - F.size(F.filter(letters, lambda y: y == x)) / size
        * F.log2(F.size(F.filter(letters, lambda y: y == x)) / size))
    return F.array(
        size, F.length("host").cast("double"), _count("/"), _count(r"\.", "host"), _count("-", "host"),
        _count("[0-9]") / size, _count("[0-9]", "host"), entropy, _count("[?&]"), _count("="))


def host_suffix() -> Column:
    """The last three labels of the host, so that subdomains share statistics."""
    return F.substring_index("host", ".", -3)


def label_by_terms(urls: DataFrame, terms: tuple[str, ...] = UNWANTED_TERMS) -> DataFrame:
    """Add ``label``: 1 when a word of the host is one of ``terms``, else 0."""
    words = F.split("host", "[.-]")
    return urls.withColumn("label", F.arrays_overlap(words, F.array(*map(F.lit, terms))).cast("double"))


def _with_features(urls: DataFrame, suffixes: DataFrame, own: Column) -> DataFrame:
    """Add ``x``. ``own``: a row's own label, which its suffix statistics leave out."""
    known = own.isNotNull().cast("double")
    n, unwanted = F.coalesce("n", F.lit(0.0)) - known, F.coalesce("unwanted", F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    return urls.withColumn("suffix", host_suffix()).join(suffixes, "suffix", "left").withColumn(
        "x", array_to_vector(F.concat(lexical_features(), F.array(F.log1p(n), (unwanted + 0.02) / (n + 1.0)))))


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], max_labelled: int = 20_000) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and risk (0 to 1, from the trees).

    ``labelled`` has url and label (1 unwanted, 0 wanted). Suffix statistics use
    all of it; the trees are fitted on about ``max_labelled`` rows at most, half
    of each label. A URL without a rule is blocked from a risk of 0.5. When only
    one label occurs there is nothing to learn: the risk is that label's value,
    0 without labels. A NULL or empty URL is judged like any other.
    """
    labelled = with_parts(labelled.select("url", "label").filter("label is not null"))
    suffixes = stored(
        labelled.groupBy(host_suffix().alias("suffix")).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").cast("double").alias("unwanted")), "url-suffixes")
    counts = suffixes.agg(F.sum("n").alias("n"), F.sum("unwanted").alias("unwanted")).first()
    unwanted = counts.unwanted or 0
    wanted = (counts.n or 0) - unwanted
    parts = with_parts(urls)
    if wanted and unwanted:
        share = F.when(F.col("label") == 1, max_labelled / 2 / unwanted).otherwise(max_labelled / 2 / wanted)
        drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000
        sample = stored(
            _with_features(labelled.filter(drawn), suffixes, F.col("label")).select(
                vector_to_array("x").alias("a"), "label"), "url-training").select(array_to_vector("a").alias("x"), "label")
        # Both labels weigh the same, however rare one of them is.
        weight = F.when(F.col("label") == 1, min(1.0, wanted / unwanted)).otherwise(min(1.0, unwanted / wanted))
        trees = GBTClassifier(featuresCol="x", weightCol="weight", maxIter=15, maxDepth=4, seed=1)
        trees.setProbabilityCol("_risks").setPredictionCol("_predicted").setRawPredictionCol("_raw")
        model = trees.fit(sample.withColumn("weight", weight))
        scored = model.transform(_with_features(parts, suffixes, F.lit(None).cast("double"))).withColumn(
            "risk", vector_to_array("_risks")[1])
    else:
        scored = parts.withColumn("risk", F.lit(1.0 if unwanted else 0.0))
    return scored.withColumn("_rule", matching_rule(rules)).select(
        *urls.columns, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("risk") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "risk")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page; labels come from terms in host names."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, label_by_terms(with_parts(pages)), RULES).select(
        "page_id", "host", "path", "rule", "verdict", "risk")
