"""Operation rules and posting labels.

Operations come from a small rule table keyed by (issuing branch tax id,
customer label).  Its size is bounded by the rules given, never by the data,
so it is broadcast.  The posting label combines the operation's suffix with
the words of the normalised note.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightbook.functions.labels import customer_label
from freightbook.functions.text import marker_word, normalize_note
from freightbook.session import reliable_checkpoint

UNDEFINED = "NÃO DEFINIDO"
# Prefix that marks a tax-exemption note; accents are required.
EXEMPTION_PREFIX = "ISENÇÃO"
# Prefix that marks a plain trip note, honoured only where the rule says so.
TRIP_PREFIX = "VG"
TRIP_LABEL = "VIAGEM"


@dataclass(frozen=True)
class OperationRule:
    """One rule: shipments issued by ``branch_id`` for ``party_id``.

    ``suffix`` ends the posting label; ``leading_marker_is_trip`` says whether a
    note starting with 'VG' is a trip for this operation.
    """

    branch_id: int
    party_id: int
    operation: str
    suffix: str
    leading_marker_is_trip: bool


# The standard rules of the billing audit: head office and branch of the
# company, each for the two customer accounts of the chocolate and cocoa lines.
STANDARD_RULES: tuple[OperationRule, ...] = (
    OperationRule(1, 1001, "CHOCOLATE PO MATRIZ - SP", "MATRIZ SP - CHOCOLATE", True),
    OperationRule(1, 1002, "CACAU PO MATRIZ - SP", "CACAU PO MATRIZ - SP", True),
    OperationRule(2, 1001, "CHOCOLATE PO FILIAL - MG", "CHOCOLATE PO FILIAL - MG", False),
    OperationRule(2, 1002, "CACAU PO FILIAL - MG", "CACAU PO FILIAL - MG", False),
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("branch_tax_id", T.StringType()),
        T.StructField("customer_label", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("suffix", T.StringType()),
        T.StructField("trip_flag", T.BooleanType()),
    ]
)


def resolve_rules(spark: SparkSession, rules: Sequence[OperationRule], branch: DataFrame, party: DataFrame) -> DataFrame:
    """Rule table keyed by the branch's tax id and the party's report label.

    Keys are read from the tables, so a rule follows the data it names.  Rules
    whose branch or party is unknown resolve to a NULL key and match nothing.
    """
    params = spark.createDataFrame(
        [(r.branch_id, r.party_id, r.operation, r.suffix, r.leading_marker_is_trip) for r in rules],
        "branch_id long, party_id long, operation string, suffix string, trip_flag boolean",
    )
    # Only the branches and parties the rules name are kept before the
    # broadcast, so its size is bounded by the rule list (ids are unique).
    branch_ids = params.select(F.col("branch_id").alias("_b_id")).distinct()
    party_ids = params.select(F.col("party_id").alias("_p_id")).distinct()
    b = branch.select(F.col("id").alias("_b_id"), F.col("tax_id").alias("branch_tax_id")).join(
        F.broadcast(branch_ids), "_b_id", "left_semi"
    )
    p = party.select(F.col("id").alias("_p_id"), customer_label("trade_name", "tax_id").alias("customer_label")).join(
        F.broadcast(party_ids), "_p_id", "left_semi"
    )
    out = params.join(F.broadcast(b), params["branch_id"] == b["_b_id"], "left").join(
        F.broadcast(p), params["party_id"] == p["_p_id"], "left"
    )
    return out.select("branch_tax_id", "customer_label", "operation", "suffix", "trip_flag")


def materialize_rules(rules: DataFrame) -> DataFrame:
    """Resolve a rule table once, with a check that no two rules share a key.

    Audit plans then read the stored rules instead of resolving the keys from the branch and party
    tables each time.  Spark broadcasts them if they are small.
    """
    return reliable_checkpoint(unique_rules(rules.select(*RULE_SCHEMA.fieldNames())))


def rules_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """A rule table given directly as (branch_tax_id, customer_label, operation, suffix, trip_flag)."""
    return spark.createDataFrame(list(rows), RULE_SCHEMA)


def lookup_operation(df: DataFrame, rules: DataFrame, tax_col: str = "branch_tax_id", label_col: str = "customer_label") -> DataFrame:
    """Add ``operation``, ``_suffix`` and ``_trip_flag`` from the rule with the same key.

    Exact, case-sensitive match on both parts; a miss or a NULL part gives
    'NÃO DEFINIDO'.  Rule keys must be unique (``unique_rules``), so the
    join never fans out.
    """
    r = rules.select(
        F.col("branch_tax_id").alias("_r_tax"),
        F.col("customer_label").alias("_r_label"),
        F.col("operation").alias("_r_operation"),
        F.col("suffix").alias("_suffix"),
        F.col("trip_flag").alias("_trip_flag"),
    ).filter(F.col("_r_tax").isNotNull() & F.col("_r_label").isNotNull())
    cond = (df[tax_col] == r["_r_tax"]) & (df[label_col] == r["_r_label"])
    out = df.join(r, cond, "left")
    out = out.withColumn("operation", F.coalesce(F.col("_r_operation"), F.lit(UNDEFINED)))
    return out.drop("_r_tax", "_r_label", "_r_operation")


def unique_rules(rules: DataFrame) -> DataFrame:
    """The rule table with a check that no two rules share a key.

    The check is part of the plan: it runs over every rule row when the
    (broadcast) rule table is built, so a repeated key fails the job whether
    or not a row would match it, without a separate job.
    """
    keys = ["branch_tax_id", "customer_label"]
    counted = rules.withColumn("_rules_per_key", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    ok = F.when(
        (F.col("_rules_per_key") > 1) & F.col("branch_tax_id").isNotNull() & F.col("customer_label").isNotNull(),
        F.raise_error(F.concat(F.lit("operation rules repeat the key "), F.coalesce(F.col("branch_tax_id"), F.lit("NULL")))),
    )
    return counted.withColumn("operation", F.coalesce(ok.cast("string"), F.col("operation"))).drop("_rules_per_key")


def posting_label(operation, note, suffix, trip_flag) -> Column:
    """Accounting label from the operation and the note; first rule wins.

    * unknown operation -> 'NÃO DEFINIDO'
    * note starting 'ISENÇÃO', or 'VG' when the rule's trip flag is set
      (a prefix test, so 'VGA' counts) -> 'VIAGEM ' + suffix
    * a word before a standalone 'VG' (not the first word) -> word + ' ' + suffix
    * otherwise 'NÃO DEFINIDO'
    """
    op = F.col(operation) if isinstance(operation, str) else operation
    key = normalize_note(note)
    word = marker_word(key)
    sfx = F.col(suffix) if isinstance(suffix, str) else suffix
    flag = F.coalesce(F.col(trip_flag) if isinstance(trip_flag, str) else trip_flag, F.lit(False))
    trip_note = key.startswith(EXEMPTION_PREFIX) | (flag & key.startswith(TRIP_PREFIX))
    return (
        F.when(op.isNull() | (op == UNDEFINED) | sfx.isNull(), F.lit(UNDEFINED))
        .when(trip_note, F.concat(F.lit(TRIP_LABEL + " "), sfx))
        .when(word.isNotNull(), F.concat(word, F.lit(" "), sfx))
        .otherwise(F.lit(UNDEFINED))
    )


def classify(df: DataFrame, rules: DataFrame, note_col: str = "note") -> DataFrame:
    """Add ``operation`` and ``posting_label``, replacing columns of those names."""
    base = df.drop(*[c for c in ("operation", "posting_label") if c in df.columns])
    out = lookup_operation(base, rules)
    out = out.withColumn("posting_label", posting_label("operation", note_col, "_suffix", "_trip_flag"))
    return out.drop("_suffix", "_trip_flag")
