"""Allowing or blocking URLs by rules and, where none fits, by a learned classifier of their spelling.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from a small table of
labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.sources.tables import read_table

#: (verdict, host, path): fits the host and its subdomains if the URL's path starts with the rule's.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
NGRAM_SIZES = (3, 4, 5)
#: So many that a new name's n-grams seldom share a place with learned ones.
FEATURES = 1 << 18
#: Probability from which the classifier blocks, both labels being equally likely beforehand.
BLOCK_FROM = 0.5

#: Words of site names to keep; some look like an unwanted one (better, alphabet, roads, spills, essex).
HARMLESS_WORDS = """
weather station theatre mathematics nation lighthouse hostel health city library earth science history museum recipes garden
travel lectures rail timetable astronomy news father mother others world reader motion thunder weaving pottery birds mountain
river theory thermal bath therapy tradition harvest handmade translation education park clock oration painting printing
engineering reading heritage north south eastern western internet restaurant orchestra union sheet music alphabet better letters
tibet roads heads loads adventure spills pillow capital essex sussex sextant spanish spark scampi cracker slotted escorial
cathedral village bakery cheese football cycling sailing school college university hospital dentist lawyer architect builder
plumber carpenter furniture fabric jewellery flowers insects whales forest desert island harbour bridge tunnel railway airport
government parliament council election budget economy physics chemistry biology geology medicine nursing grammar dictionary poetry
novels cinema photography sculpture dance opera guitar piano violin choir kitchen coffee vineyard brewery
""".split()
#: Words of site names to leave out.
UNWANTED_WORDS = """
casino gambling betting bets wager poker slots roulette jackpot blackjack lottery bingo
porn xxx sex nude adult escort hentai webcam-girls milf fetish
viagra cialis pills steroids payday loans replica counterfeit
spam scam phishing malware trojan ransomware botnet keygen warez cracked
ads adserver popups clickbait backlinks doorway
""".split()
#: Sites of both kinds have names with these, so that they tell nothing.
COMPANIONS = ("%s", "my-%s", "best-%s", "%s-online", "%s-world", "the%s", "%s-club", "%s-zone", "top%s")
#: Around a name and a number that depends on nothing else than it.
FRAMES = (
    "https://%s.example.com/en/%d/", "https://www.%s.example.net/fr/%d", "http://blog.%s.example.com/de/%d.html", "https://m.%s.example.net/es/%d",
    "https://www.%s.example.com/", "http://%s.example.net/en/page/%d", "https://blog.%s.example.net/index.html", "https://m.%s.example.com/en/%d",
)


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null if none does; of equally long ones the first."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[
        F.when(F.concat(F.lit("."), host).endswith("." + of_host) & path.startswith(of_path),
               F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, of_host, of_path in longest_first
    ])


def spelling(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, with marks at both ends."""
    name = F.concat(F.lit("^"), host, path, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - n + 1, F.lit(1))), lambda i, n=n: F.substring(name, i, F.lit(n))) for n in NGRAM_SIZES]
    return F.concat(*grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table: url, label (1: block).  Every word comes with every companion in every frame."""
    words = ", ".join(f"('{word}', {label}D)" for label, group in ((0, HARMLESS_WORDS), (1, UNWANTED_WORDS)) for word in group)
    table = spark.sql(f"SELECT * FROM VALUES {words} AS t(name, label)")
    for patterns in (COMPANIONS, FRAMES):
        filled = [F.format_string(p, "name", F.pmod(F.xxhash64("name", F.lit(i)), F.lit(1000))) for i, p in enumerate(patterns)]
        table = table.select("label", F.explode(F.array(*filled)).alias("name"))
    return table.select(F.col("name").alias("url"), "label")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on the hashed n-grams of labelled URLs (url, label); null labels are ignored.

    Both labels weigh the same in all, so that n-grams of both tell nothing.  Features keep their scale: scaled ones would
    favour rare n-grams across a word's edge over those inside it.
    """
    known = labelled.where("label is not null")
    unwanted = known.agg(F.avg("label")).first()[0]
    weight = F.when(F.col("label") == 1, 1 - unwanted).otherwise(unwanted) if 0 < unwanted < 1 else F.lit(1.0)
    grams = known.select("label", weight.alias("weight"), spelling(host_of("url"), path_of("url")).alias("grams"))
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
             LogisticRegression(regParam=1e-5, maxIter=100, standardization=False, weightCol="weight", predictionCol="blocked", threshold=BLOCK_FROM)]
    return Pipeline(stages=steps).fit(grams.coalesce(1))


def filter_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict (allow or block).

    The longest fitting rule decides; where ``rule`` is null, the classifier does.  A null URL, or one without ``://``,
    has an empty host and path and is judged by the classifier like any other.  Repeated rows and null ids are kept.
    """
    model = fit_url_model(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = model.transform(parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("grams", spelling(F.col("host"), F.col("path"))))
    learned = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, root, "pages"))
