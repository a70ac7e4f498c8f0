"""Secret scans over every stored version of a text, with a ledger of what was already scanned.

A blob is a distinct text, addressed by its SHA-256. The ledger keeps one row per blob and scan:
the rule versions applied and the spans found. A scan reads only blobs with a rule version that
the ledger lacks, then joins findings back to every row that holds the blob. Changing a rule
means raising its version, which rescans the blobs for that rule alone.

NULL text counts as empty. Repeated rows are scanned once and each gets the findings. Spans are
in code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.text import whole_text


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of hex digits is matched whole, so asking for 32 at once finds the same spans.
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Formats with a fixed public prefix.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES
SPAN = "struct<start:int,turn:int,end:int,kind:string>"


def _spans(text: Column, rule: SecretRule, turn: int) -> Column:
    """Spans of one rule, from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(turn).alias("turn"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(part["value"]) >= rule.min_length, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda done: done["found"])).otherwise(start["found"])


def scan_unseen(versions: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Scan what the ledger lacks, append it there, and return the ledger.

    ``versions`` has a column ``text``. The ledger at ``ledger_path`` is Parquet with columns
    ``blob``, ``rules`` (keys of the rule versions applied) and ``spans``.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    # The partial aggregation leaves one copy of a text per task before anything is shuffled.
    blobs = versions.select(whole_text().alias("text")).groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    ledger = read_ledger(spark, ledger_path)
    if ledger is None:
        pending = blobs.withColumn("rules", keys)
    else:
        done = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        pending = blobs.join(done, "blob", "left").withColumn("rules", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
    spans = F.concat(*[
        F.when(F.array_contains("rules", r.key), _spans(F.col("text"), r, turn)).otherwise(F.array().cast(f"array<{SPAN}>"))
        for turn, r in enumerate(rules)
    ])
    pending.filter(F.size("rules") > 0).select("blob", "rules", spans.alias("spans")).write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path)


def read_ledger(spark, path: str) -> DataFrame | None:
    """The ledger, or None before its first scan."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
        return None
    return spark.read.schema(f"blob string, rules array<string>, spans array<{SPAN}>").parquet(path)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(versions: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Per row of ``versions``: ``doc_id`` and ``found``, its spans under the current rules by place."""
    ledger = scan_unseen(versions, ledger_path, rules)
    current = F.array(*[F.lit(r.kind) for r in rules])
    # A blob rescanned for a raised rule version keeps only the newest spans of that rule.
    latest = ledger.select("blob", F.explode("rules").alias("rule"), "spans").filter(F.col("rule").isin([r.key for r in rules]))
    own = F.filter("spans", lambda s: (s["kind"] == F.substring_index("rule", "@", 1)) & F.array_contains(current, s["kind"]))
    found = latest.select("blob", own.alias("spans")).filter(F.size("spans") > 0).groupBy("blob").agg(
        F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans")
    )
    paths = versions.select("doc_id", F.sha2(whole_text(), 256).alias("blob"))
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("found"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per base rule, a digest of the base spans, and all spans as text."""
    base = F.filter("found", lambda s: s["turn"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )
