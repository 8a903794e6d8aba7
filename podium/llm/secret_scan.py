"""Finding credentials in texts, scanning each distinct text once per set of rules.

Every version of a text is a *blob*, known by the SHA-256 of its bytes. The ledger is a table with
one row per blob and rule set: what was found, also if that is nothing. A scan looks at the
blobs that have no row yet, adds theirs, and joins all findings back to the rows that hold the blob.
So copies are scanned once, a later run scans new texts only, and new rules scan everything again.

The ledger only grows. A scan that stops halfway leaves whole rows, and the next one does the rest;
blobs that two scans added at once count once.

Defined results: a null text is an empty one. Rows may repeat, and may have no id.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.workspace import saved


@dataclass(frozen=True)
class Rule:
    """Spans of ``pattern`` whose ``group`` has ``least`` characters or more. Texts without any of the ``hints`` (in lower case) have none."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    hints: tuple[str, ...] = ()


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6, any_case=True, hints=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key-----",)),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hints=("eyj",)),
)

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"
_LEDGER = f"blob binary, rules string, findings {FINDINGS}"


def version_of(rules: tuple[Rule, ...]) -> str:
    """A name for these rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def findings(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """The spans in a text by start, in code points, each with its kind."""
    low, out = text.lower(), []
    for order, rule in enumerate(rules):
        if rule.hints and not any(h in low for h in rule.hints):
            continue
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), order, {"kind": rule.kind, "start": m.start(), "end": m.end()}))
    return [x for _, _, x in sorted(out, key=lambda x: x[:2])]


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scanned(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``id``, ``blob`` and ``findings``. New blobs are added to the table at ``ledger``."""
    spark, version = docs.sparkSession, version_of(rules)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    holders = saved(rows.select("id", "blob"), "blob-holders")
    known = _ledger(spark, ledger).where(F.col("rules") == version)
    new = holders.groupBy("blob").agg(F.min("id").alias("holder")).join(known, "blob", "left_anti")

    def scan(texts: pa.Array) -> pa.Array:
        found = [findings(t.as_py().decode(errors="replace"), rules) for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    texts = rows.alias("r").join(new.alias("n"), (F.col("r.blob") == F.col("n.blob")) & F.col("r.id").eqNullSafe(F.col("n.holder")))
    found = texts.select("r.blob", F.lit(version).alias("rules"), F.arrow_udf(scan, FINDINGS).asNondeterministic()("r.text").alias("findings"))
    found.write.mode("append").parquet(ledger)
    secrets = _ledger(spark, ledger).where((F.col("rules") == version) & (F.size("findings") > 0)).dropDuplicates(["blob"])
    joined = holders.join(secrets.select("blob", "findings"), "blob", "left")
    return joined.select("id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
