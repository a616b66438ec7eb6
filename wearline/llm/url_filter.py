"""URL filtering by given rules, and by association rules mined from their verdicts.

A given rule names a host and the start of a path, and fits that host with all its
subdomains.  The longest rule that fits decides.

URLs that no rule fits are judged by what the others have in common with them.  Every
label, folder and parameter of a URL is a token.  A URL is looked at through one or more
views: each shows what kind of host and page it is, and one stretch of its labels,
folders and parameters.  Spark's FP-growth finds the token combinations that are frequent
in the same view of the labelled URLs.  Those that lead to one verdict with enough support and
confidence become rules.  An inverted index from token to rules finds the ones whose
tokens a URL has; the most confident, then the best supported, decides.  If none
matches, the more frequent label does.

A view has at most eight tokens, so at most 256 combinations of tokens times
``1 / min_support`` can be frequent for each view that a URL has on average, however
large the table is.  Tokens of stretches that lie apart are not combined.

A null URL, or one without ``://``, has an empty host and path and no tokens.  Without
any labels the verdict is to allow.  Repeated URLs count each time in mining and are
judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import read, rows_of

#: Verdict, host, and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6

_VERDICT = "verdict="
_COUNTED = r"^(0:|\d+:(site|subfolder|parameter)=)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest fitting rule as ``rule`` and ``verdict``, or null."""
    fits = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        here = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(start))
        fits = F.when(here, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def url_views(url: Column, host: Column, path: Column) -> Column:
    """Arrays of at most eight tokens that together name every part of a URL.

    View ``k`` shows the label, the two folders and the parameter at place ``k``.
    """
    names, folders = F.split(host, r"\."), F.split(path, "/")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parameters = F.filter(F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1)), lambda x: x != "")
    kind = {
        "top": F.get(names, F.size(names) - 1),
        "domain": F.get(names, F.size(names) - 2),
        "first": F.when(F.size(names) > 3, F.get(names, F.lit(0))),
        "type": F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1),
    }

    def view(k: Column) -> Column:
        # the last part of a path names the page, unless it is the only one
        parts = kind | {
            "site": F.get(names, F.size(names) - 3 - k),
            "folder": F.when(F.size(folders) > k + 2, F.get(folders, k + 1)),
            "subfolder": F.when(F.size(folders) > k + 3, F.get(folders, k + 2)),
            "parameter": F.get(parameters, k),
        }
        return F.array_compact(F.array(*(F.when(part != "", F.concat(k.cast("string"), F.lit(f":{name}="), part)) for name, part in parts.items())))

    last = F.greatest(F.size(names) - 3, F.size(folders) - 4, F.size(parameters) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), view)


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[tuple[frozenset[str], str]]:
    """Token combinations and their verdicts, the strongest first.

    ``labelled`` has ``views`` and ``verdict``.  The last rule has no tokens and
    gives the most frequent verdict.
    """
    shares = labelled.groupBy("verdict").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "verdict").collect()
    if not shares:
        return [(frozenset(), "allow")]
    n_views = labelled.agg(F.sum(F.size("views"))).first()[0]
    baskets = labelled.select(F.explode("views").alias("tokens"), "verdict")
    baskets = baskets.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    # support is a share of all URLs, not of all views
    share = sum(row["n"] for row in shares) / n_views
    model = FPGrowth(minSupport=min_support * share, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT)))
    # every URL has the first view; a later one counts all URLs only for the tokens that call for it
    found = found.where(F.exists("antecedent", lambda token: token.rlike(_COUNTED))).collect()
    ranked = sorted(found, key=lambda rule: (-rule["confidence"], -rule["support"], len(rule["antecedent"]), sorted(rule["antecedent"])))
    rules, kept = [], set()
    for rule in ranked:
        tokens, verdict = frozenset(rule["antecedent"]), rule["consequent"][0].removeprefix(_VERDICT)
        # a part of the combination that ranks higher always decides first
        if not any(tokens - {token} in kept for token in tokens):
            rules.append((tokens, verdict))
        kept.add(tokens)
    return [*rules, (frozenset(), shares[0]["verdict"])]


def by_mined_rules(rules: list[tuple[frozenset[str], str]]):
    """A pandas function from token arrays to verdicts."""
    index: dict[str, list[int]] = defaultdict(list)
    for number, (tokens, _) in enumerate(rules):
        for token in tokens:
            index[token].append(number)

    def verdict(tokens: list[str]) -> str:
        left: dict[int, int] = {}
        best = len(rules) - 1
        for token in set(tokens):
            for number in index.get(token, ()):
                left[number] = left.get(number, len(rules[number][0])) - 1
                if not left[number]:
                    best = min(best, number)
        return rules[best][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, str] = {}
        for batch in batches:
            verdicts = []
            for (tokens,) in rows_of(batch, "tokens"):
                key = tuple(tokens)
                if key not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[key] = verdict(tokens)
                verdicts.append(known[key])
            names = [name for name in batch.schema.names if name != "tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in names), pa.array(verdicts, pa.string())], names=[*names, "mined"])

    return run


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = parsed.select("page_id", "host", "path", url_views(F.col("url"), F.col("host"), F.col("path")).alias("views"), fitting_rule(rules, F.col("host"), F.col("path")).alias("fits"))
    parsed = parsed.select("page_id", "host", "path", "views", F.col("fits.rule").alias("rule"), F.col("fits.verdict").alias("given"))
    mined = mine_rules(parsed.where("given is not null").select("views", F.col("given").alias("verdict")))
    key = pages.schema["page_id"].dataType.simpleString()
    judged = parsed.select("page_id", "host", "path", "rule", "given", F.flatten("views").alias("tokens")).mapInArrow(by_mined_rules(mined), f"page_id {key}, host string, path string, rule string, given string, mined string")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("given", "mined").alias("verdict"))


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge(read(spark, root, "pages"))
