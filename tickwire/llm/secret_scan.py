"""Secret scans over an incremental ledger of content-addressed texts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm.storage import stored
from tickwire.operators.joins import join_dimension


class Rule(NamedTuple):
    kind: str
    pattern: str
    hints: tuple[str, ...]  # a text without any of these, in lower case, can't match; none: the pattern itself is tried
    value_group: int = 0    # the group whose length counts
    min_length: int = 1     # shorter matches are dropped, but what follows starts after them


# A private key goes on to its END line. Where that is missing, it takes the lines of base64 that follow, with the headers of
# encrypted keys; line breaks can be written as \n. Possessive repeats keep Java's matcher from recursing on long texts.
_KEY_TO_END = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_KEY_LINES = (r"""(?:(?:[\s>"',|]|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{40,}+"""
              r"""|[A-Za-z0-9+/=]++(?=[\x20\t"',|]*+(?:[\r\n\\]|\z))))*+""")

# In the order in which kinds are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("passw", "secret", "token", "api"), 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", ()),
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_LINES})", ("private key",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", ("eyj",)),
)
# Change it with the rules or the places they give: texts scanned under another version are scanned again.
RULES_VERSION = "3"
LEDGER_SCHEMA = "blob string, rules string, spans array<struct<start:bigint,kind_no:int,kind:string,end:bigint>>"


def blob_id(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(texts: DataFrame) -> DataFrame:
    """(blob, spans) for each blob in (blob, text) with secrets; spans in code points, end exclusive.

    Spark finds matches without their places. The text between them gives the
    places: a match starts where all that comes before it ends. Of a blob with
    several rows the matches of one count; they are reduced here and not
    before the search, so that no text is shuffled for it.
    """
    lower = F.lower("text")
    found = []
    for number, rule in enumerate(RULES):
        likely = F.lit(False)
        for hint in rule.hints:
            likely = likely | lower.contains(hint)
        pattern = F.lit(rule.pattern)
        matches = F.transform(
            F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.value_group)).alias("value"),
                         F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap")),
            lambda m: F.struct(F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value"), m["gap"].alias("gap")))
        found.append(F.struct(F.lit(number).alias("kind_no"), F.lit(rule.kind).alias("kind"), F.lit(rule.min_length).alias("least"),
                              F.when(likely if rule.hints else F.col("text").rlike(rule.pattern), matches).alias("matches")))
    before = Window.partitionBy("blob", "kind_no").orderBy("pos")
    rows = (texts.select("blob", F.explode(F.array(*found)).alias("found")).select("blob", "found.*")
            .filter(F.size("matches") > 1).dropDuplicates(["blob", "kind_no"])
            .select("blob", "kind_no", "kind", "least", F.posexplode("matches").alias("pos", "m"))
            .withColumn("end", F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(before).cast("long"))
            .filter("m.value >= least"))
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), "kind_no", "kind", "end")
    return rows.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def read_ledger(spark, path: str) -> DataFrame:
    """(blob, rules, spans) of every text scanned so far; empty where nothing has been written."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Scan texts not yet scanned under these rules, add them to the ledger and return (doc_id, blob, spans) for every row.

    ``versions`` holds doc_id and text, one row for each version of a
    document. Equal texts are one blob and are scanned in whichever run first
    sees them, in the rows with the smallest id that has the text. Every scanned blob enters the ledger, with null spans if
    it holds no secret. A run that fails before its write adds nothing; of a
    blob that two simultaneous runs add, either entry serves. Null texts
    count as empty, repeated rows return repeated.
    """
    spark = versions.sparkSession
    addressed = versions.select("doc_id", "text", blob_id(F.col("text")).alias("blob"))
    paths = stored(addressed.select("doc_id", "blob"), "secret-paths")
    known = read_ledger(spark, ledger_path).filter(F.col("rules") == RULES_VERSION)
    unseen = stored(paths.groupBy("blob").agg(F.min("doc_id").alias("first_id")).join(known, "blob", "left_anti"), "secret-unseen")
    firsts = unseen.select(F.col("blob").alias("new_blob"), "first_id").hint("shuffle_hash")
    texts = (versions.select("doc_id", "text").join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")))
             .filter(blob_id(F.col("text")) == F.col("new_blob")).select(F.col("new_blob").alias("blob"), "text"))
    found = unseen.select("blob").join(find_secrets(texts), "blob", "left")
    found.select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger_path)
    findings = (read_ledger(spark, ledger_path).filter((F.col("rules") == RULES_VERSION) & F.col("spans").isNotNull())
                .dropDuplicates(["blob"]).select("blob", "spans"))
    return paths.join(findings, "blob", "left").select("doc_id", "blob", "spans")


def redact(documents: DataFrame, found: DataFrame, marker: str = "[secret]") -> DataFrame:
    """Put ``marker`` in the place of every secret in ``text``; overlapping secrets get one. All columns and rows stay.

    ``found`` is what ``scan_versions`` returns for these documents.
    """
    secrets = found.filter("spans is not null").select("blob", "spans").dropDuplicates(["blob"])
    before = Window.partitionBy("blob").orderBy("span.start", "span.end").rowsBetween(Window.unboundedPreceding, -1)
    islands = (secrets.select("blob", F.explode("spans").alias("span"))
               .withColumn("reached", F.coalesce(F.max("span.end").over(before), F.lit(0)))
               .withColumn("island", F.sum((F.col("span.start") >= F.col("reached")).cast("int")).over(
                   Window.partitionBy("blob").orderBy("span.start", "span.end")))
               .groupBy("blob", "island").agg(F.min("span.start").alias("start"), F.max("span.end").alias("end")))
    after = F.lead("start").over(Window.partitionBy("blob").orderBy("start"))
    gaps = (islands.select("blob", "start", F.struct("end", after.alias("next")).alias("gap"))
            .groupBy("blob").agg(F.min("start").alias("first"), F.array_sort(F.collect_list("gap")).alias("gaps")))
    columns = documents.columns
    keyed = documents.select(F.struct(*(documents[f"`{c}`"] for c in columns)).alias("row"), blob_id(documents["text"]).alias("blob"))
    text, whole = F.col("row.text"), F.lit(2**31 - 1)
    rest = F.transform("gaps", lambda gap: F.substr(text, gap["end"].cast("int") + 1,
                                                    F.coalesce(gap["next"] - gap["end"], whole).cast("int")))
    clean = F.concat(F.substr(text, F.lit(1), F.col("first").cast("int")), F.lit(marker), F.array_join(rest, marker))
    joined = join_dimension(keyed, stored(gaps, "secret-gaps"), ["blob"], "left", salt_from=["row.doc_id"])
    return joined.select(*(F.when(F.col("first").isNull(), text).otherwise(clean).alias(c) if c == "text" else F.col(f"row.`{c}`")
                           for c in columns))
