"""URL filters: rules for hosts and paths, and a character model for all URLs without a rule.

URLs that a rule accepts or rejects train two Markov models over characters. Each model
blends contexts of up to ``CONTEXT`` characters, every context backing off to the next
shorter one (Witten-Bell smoothing). A URL without a rule is judged by the difference of
its two log-likelihoods per character, against a limit calibrated on rule-covered URLs
that the models have not seen.

In this smoothing the likelihood of a URL is a sum over its substrings: each known context
adds the logarithm of its back-off weight, each known n-gram what it is likelier than its
back-off. So both models together are one table of substrings with a weight each, and
scoring is one join and one sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.broadcast import broadcast_if_small
from rillet.sources.shared_tables import SharedTables

ALLOW, BLOCK = "allow", "block"
#: Sites and parts of sites whose verdict is settled, as host and start of the path.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: Longest context in characters.
CONTEXT = 3
#: One in so many rule-covered URLs calibrates the limit instead of training the models.
CALIBRATION_SHARE = 5
#: Width of the score classes among which the limit is chosen.
SCORE_STEP = 0.01
#: Probability of a character that a model has never seen.
UNSEEN = 1 / 256
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null and for texts without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` whose host or a subdomain of it is ``host`` and whose path begins ``path``."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _substrings(url: Column) -> Column:
    """All substrings of up to ``CONTEXT`` + 1 characters of a marked URL, with null for those past its end."""

    def at_each_place(characters: Column) -> Column:
        def from_place(i: Column) -> Column:
            return F.array(*[F.concat(*[F.get(characters, i + k) for k in range(n + 1)]) for n in range(CONTEXT + 1)])

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(characters) - 1), from_place))

    marked = F.split(F.concat(F.lit(_START), F.translate(url, _UPPER, _LOWER), F.lit(_END)), "")
    # The outer lambda names the characters, so that the URL is split once.
    return F.flatten(F.transform(F.array(marked), at_each_place))


def _with_grams(urls: DataFrame) -> DataFrame:
    """Each row of ``urls`` once for each of its substrings, without the URL itself."""
    others = [c for c in urls.columns if c != "url"]
    return urls.select(*others, F.explode(_substrings(F.col("url"))).alias("gram")).where("gram is not null")


def _shorter(gram: str) -> Column:
    return F.expr(f"left({gram}, char_length({gram}) - 1)")


def train(labelled: DataFrame, tables: SharedTables) -> DataFrame:
    """The weight of each substring (``gram``, ``weight``), positive where it speaks for acceptance.

    ``labelled`` has ``url`` and ``accepted``; every row counts, repeated ones too.
    """
    classes = {"allowed": F.col("accepted"), "blocked": ~F.col("accepted")}
    counts = tables.write(_with_grams(labelled).groupBy("gram").agg(*[F.count_if(c).alias(name) for name, c in classes.items()]), "url-grams")
    followed = counts.where(F.col("gram") != _START).groupBy(_shorter("gram").alias("context")).agg(
        *[F.sum(c).alias(f"{c}_total") for c in classes], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes]
    )
    followed = tables.write(followed, "url-contexts")
    entries = counts.where(F.col("gram") != _START).withColumn("context", _shorter("gram")).join(followed, "context")
    suffixes = counts.select("gram", F.explode(F.expr("transform(sequence(1, char_length(gram)), n -> right(gram, n))")).alias("suffix"))
    chain = suffixes.join(entries.withColumnRenamed("gram", "suffix"), "suffix").groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct(F.char_length("suffix").alias("n"), *classes, *[f"{c}_{x}" for c in classes for x in ("total", "kinds")]))).alias("steps")
    )

    def probability(steps: Column, name: str) -> Column:
        """Of the last character after the others, from the shortest context to the longest."""
        blend = lambda p, s: (s[name] + s[f"{name}_kinds"] * p) / (s[f"{name}_total"] + s[f"{name}_kinds"])
        return F.aggregate(steps, F.lit(UNSEEN), lambda p, s: F.when(s[f"{name}_kinds"] > 0, blend(p, s)).otherwise(p))

    def back_off(total: Column, kinds: Column) -> Column:
        return F.when(kinds > 0, F.ln(kinds / (total + kinds))).otherwise(0.0)

    def gain(name: str) -> Column:
        """How much likelier the n-gram is than its back-off; nothing where the model has not seen it."""
        last = F.element_at("steps", -1)
        shorter = probability(F.slice("steps", 1, F.size("steps") - 1), name)
        more = F.ln(probability(F.col("steps"), name)) - F.ln(shorter) - back_off(last[f"{name}_total"], last[f"{name}_kinds"])
        return F.when(last[name] > 0, more).otherwise(0.0)

    as_gram = chain.select("gram", (gain("allowed") - gain("blocked")).alias("weight"))
    as_context = followed.where("context != ''").select(
        F.col("context").alias("gram"),
        (back_off(*[F.col(f"allowed_{x}") for x in ("total", "kinds")]) - back_off(*[F.col(f"blocked_{x}") for x in ("total", "kinds")])).alias("weight"),
    )
    return tables.write(as_gram.unionByName(as_context).groupBy("gram").agg(F.sum("weight").alias("weight")), "url-weights")


def scores(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``url_id`` and ``score`` for each row of ``urls``: its difference of log-likelihoods per character.

    The empty context adds the same to every score and is left to the calibrated limit.
    """
    weights, _ = broadcast_if_small(weights)
    characters = F.char_length("url") + 1
    grams = _with_grams(urls.select("url_id", "url", characters.alias("characters")))
    found = grams.join(weights, "gram", "left").groupBy("url_id", "characters").agg(F.sum("weight").alias("sum"))
    return found.select("url_id", (F.coalesce("sum", F.lit(0.0)) / F.col("characters")).alias("score"))


def calibrated_limit(judged: DataFrame) -> float | None:
    """The limit on ``score`` that best parts ``accepted`` from other URLs, both kinds weighing the same.

    Null unless there are URLs of both kinds. Only classes of scores are ordered in one
    task; their number depends on the range of scores, not on that of URLs.
    """
    classes = judged.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    everything, upwards = Window.partitionBy(), Window.orderBy("step")
    share_below = {c: (F.sum(c).over(upwards) - F.col(c)) / F.nullif(F.sum(c).over(everything), F.lit(0)) for c in ("good", "bad")}
    cuts = classes.select(
        (share_below["bad"] - share_below["good"]).alias("quality"),
        ((F.coalesce(F.lag("step").over(upwards) + 1, "step") + F.col("step")) / 2 * SCORE_STEP).alias("limit"),
    )
    return cuts.agg(F.max_by("limit", "quality")).first()[0]


def url_verdicts(pages: DataFrame, tables: SharedTables, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` for each row of ``pages``.

    The rule decides; without one the character model does. Where ``rules`` accept no URL
    or reject none, there is nothing to compare with and all others are allowed. Null URLs
    read as empty; repeated rows stay, but each distinct URL trains the models once.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    host, path = host_and_path("url")
    known = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    urls = pages.select("url").distinct().withColumn("rule", matching_rule(host, path, rules)).withColumn("known", known)
    kept_back = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    urls = tables.write(urls.withColumns({"kept_back": kept_back, "url_id": F.monotonically_increasing_id()}), "urls")
    accepted = F.col("known") == ALLOW
    weights = train(urls.where("known is not null and not kept_back").select("url", accepted.alias("accepted")), tables)
    scored = tables.write(scores(urls.where("known is null or kept_back"), weights), "url-scores")
    limit = calibrated_limit(scored.join(urls.where("known is not null").select("url_id", accepted.alias("accepted")), "url_id"))
    judged = F.when(F.col("score") < F.lit(limit), BLOCK).otherwise(ALLOW)
    verdicts = urls.join(scored, "url_id", "left").select("url", "rule", F.coalesce("known", judged).alias("verdict"))
    return pages.join(verdicts, "url").select("page_id", host.alias("host"), path.alias("path"), "rule", "verdict")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl or keep each of the ``pages``, by its URL."""
    return url_verdicts(spark.read.parquet(f"{tables_dir}/pages.parquet"), SharedTables(spark, "url-filters"))
