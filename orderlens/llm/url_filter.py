"""URL filter: curated rules first, a character language-model ratio for the rest.

Rules name a host and a start of the path. They can't name every site, so the
urls they decide teach two character models, one of accepted and one of
rejected urls. Each predicts a character from the ones before it, with as long
a context as it has seen and less weight the rarer the context (Witten-Bell
smoothing down to single characters). A url without a rule is judged by the
difference of both log-likelihoods per character, against a threshold that
separates best the decided urls held back from the counts.

The rules decided the urls to learn from, so what rules name would only give the
rules back: the models don't see the end of a host and the start of a path, as
far as any rule reaches. They read all the rest, with its numbers, query and
fragment. Urls are held back by whole sites, and unless the models tell sites
apart that they haven't seen, they have learned nothing and block nothing.
Callers can add urls of their own that they accept or reject.

Counting, smoothing and scoring are joins and aggregates over distinct urls and
their character groups, so the models grow with the data and nothing but the
threshold reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER = 5
# Characters that a url may hold; the chance of one never seen before.
ALPHABET = 128
START, END = "\u0002", "\u0003"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BINS = 100
# Two samples of sites differ more than this, times a factor for their sizes, by a chance of one percent.
CHANCE = 1.63


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    def fits(rule: str) -> Column:
        at = rule.find("/") if "/" in rule else len(rule)
        own_host = rule[:at]
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(rule[at:])

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def unruled_text(url: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The site and the whole text of a url without what rules can name.

    As many labels go from the end of every host, and as many folders from the
    start of every path, as the longest rules have. A site that is empty then is
    given by the text. A url without ``://`` stays whole.
    """
    hosts, paths = zip(*[rule.partition("/")[::2] for rule in rules]) if rules else ((), ())
    labels = max((host.count(".") + 1 for host in hosts), default=0)
    folders = max((len([f for f in path.split("/") if f]) for path in paths), default=0)
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    site, rest = url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    if labels:
        site = F.regexp_replace(site, rf"(?:(?:^|\.)[^.]*){{1,{labels}}}$", "")
    if folders:
        rest = F.regexp_replace(rest, rf"^(?:/[^/?#]*){{1,{folders}}}", "")
    text = F.when(scheme == "", url).otherwise(F.concat(scheme, site, rest))
    return F.when(site == "", text).otherwise(site), text


def _groups(urls: DataFrame) -> DataFrame:
    """One row per character of a url, with the ``ORDER`` characters that end in it, in place of ``url``."""
    padded = F.concat(F.lit(START * (ORDER - 1)), F.col("url"), F.lit(END))
    each = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))."), F.lit(1))
    return urls.withColumn("gram", F.explode(each)).drop("url")


def _model(grams: DataFrame) -> DataFrame:
    """(gram, ratio): how much likelier its last character is among accepted urls, as a logarithm.

    ``grams`` has rows (gram, accepted, rejected) with weights, zero for groups
    that only undecided urls hold.
    """
    base = F.lit(1.0 / ALPHABET)
    shorter = None
    for k in range(1, ORDER + 1):
        level = (grams.groupBy(F.substring("gram", ORDER - k + 1, k).alias("gram"))
                 .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
        context = Window.partitionBy(F.substring("gram", 1, k - 1))
        for side in ("accepted", "rejected"):
            level = (level.withColumn(f"{side}_all", F.sum(side).over(context))
                     .withColumn(f"{side}_kinds", F.count(F.when(F.col(side) > 0, 1)).over(context)))
        if shorter is None:
            level = level.withColumn("accepted_less", base).withColumn("rejected_less", base)
        else:
            level = level.join(shorter, F.substring(level["gram"], 2, k - 1) == shorter["tail"]).drop("tail")
        for side in ("accepted", "rejected"):
            seen = F.col(f"{side}_all") + F.col(f"{side}_kinds")
            level = level.withColumn(f"{side}_p", F.when(seen == 0, F.col(f"{side}_less")).otherwise(
                (F.col(side) + F.col(f"{side}_kinds") * F.col(f"{side}_less")) / seen))
        shorter = level.select(F.col("gram").alias("tail"), F.col("accepted_p").alias("accepted_less"),
                               F.col("rejected_p").alias("rejected_less"))
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("accepted_less") / F.col("rejected_less")).alias("ratio"))


def url_scores(urls: DataFrame) -> DataFrame:
    """(id, score): mean log-likelihood difference per character, the end included.

    ``urls`` has distinct urls, each with an id and the weights ``accepted`` and ``rejected``.
    """
    cut = stored(_groups(urls), "url_groups")
    model = _model(cut.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    return cut.join(model, "gram").groupBy("id").agg(F.avg("ratio").alias("score"))


def best_threshold(scored: DataFrame) -> float | None:
    """The score that tells accepted from rejected urls best, giving both sides equal weight.

    ``scored`` has site, score, accepted and rejected. Scores are counted in bins of a
    hundredth, and the threshold lies halfway in the gap below the bin found.
    None if chance alone could tell so many sites apart as well, or without urls
    of both kinds.
    """
    binned = (scored.groupBy(F.floor(F.col("score") * BINS).alias("bin"))
              .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gain = (F.coalesce(F.sum("rejected").over(below), F.lit(0)) / F.nullif(F.sum("rejected").over(everything), F.lit(0))
            - F.coalesce(F.sum("accepted").over(below), F.lit(0)) / F.nullif(F.sum("accepted").over(everything), F.lit(0)))
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))) / (2 * BINS)
    best = binned.select("bin", middle.alias("middle"), gain.alias("gain")).where("gain IS NOT NULL").orderBy(F.desc("gain"), F.abs("bin")).first()
    if not best:
        return None
    per_site = scored.groupBy("site").agg(F.max("accepted").alias("accepted"), F.max("rejected").alias("rejected"))
    good, bad = per_site.agg(F.count_if(F.col("accepted") > 0), F.count_if(F.col("rejected") > 0)).first()
    return best["middle"] if best["gain"] > CHANCE * ((good + bad) / (good * bad)) ** 0.5 else None


def judge_urls(pages: DataFrame, url: str = "url", rules: dict[str, str] | None = None,
               examples: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (allow or block).

    These replace columns of the same names. ``examples`` has urls (url string,
    accepted boolean) to learn from beside those that the rules decide. A null or
    empty url says nothing against its page: it has score 0 and is allowed.
    """
    rules = RULES if rules is None else rules
    u = F.col(f"`{url}`")
    judged = pages.withColumns({"host": url_host(u), "path": url_path(u)})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    site, text = unruled_text(u, rules)
    judged = judged.withColumns({"__by_rule": by_rule, "__site": site, "__text": F.when(u != "", text)})

    known = judged.select(F.col("__site").alias("site"), F.col("__text").alias("url"), F.col("__by_rule").alias("verdict"))
    if examples is not None:
        site, text = unruled_text(F.col("url"), rules)
        known = known.unionByName(examples.select(site.alias("site"), text.alias("url"), F.when(F.col("accepted"), "allow").otherwise("block").alias("verdict")))
    decided = known.where("url IS NOT NULL").groupBy("site", "url").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected"))
    # Ids are shorter than urls, which are repeated for each of their characters.
    decided = stored(decided.withColumn("held_back", F.crc32("site") % 5 == 0)
                     .withColumn("id", F.monotonically_increasing_id()), "urls")
    counted = [F.when(F.col("held_back"), 0).otherwise(F.col(c)).alias(c) for c in ("accepted", "rejected")]
    scores = stored(decided.join(url_scores(decided.select("id", "url", *counted)), "id"), "url_scores")
    threshold = best_threshold(scores.where("held_back"))

    scores = scores.select(F.col("url").alias("__scored"), F.col("score"))
    kept = [c for c in judged.columns if c not in ("score", "verdict")]
    blocked = F.lit(False) if threshold is None else F.col("score") < threshold
    return (judged.select(*[F.col(f"`{c}`") for c in kept]).join(scores, F.col("__text") == F.col("__scored"), "left")
            .withColumn("verdict", F.coalesce("__by_rule", F.when(blocked, "block").otherwise("allow")))
            .withColumn("score", F.coalesce("score", F.lit(0.0))).drop("__by_rule", "__site", "__text", "__scored"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
