"""Finds credentials in texts and tells live ones from copied examples.

Patterns give candidates.  Over the whole corpus, each candidate's hash is
counted by distinct owners and repositories: a key that many owners carry, or
that stands in very many repositories whoever owns them, comes from
documentation; one in a few places of a single owner looks live.  Strings in
a provider's own key format are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.llm.text import read_table, stored, text_or_empty

# Kind, pattern, the group that holds the secret, and its least length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("format", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
               r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
               r"|-----BEGIN [A-Z ]*PRIVATE KEY-----\s[A-Za-z0-9+/=\s]{16,}", 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS]
BASE_KINDS = 3
MATCH = "array<struct<kind:int,number:int,gap:int,length:int,item:bigint>>"
# A secret that more distinct owners than this have is taken for a copied example.
MAX_OWNERS = 3
# So is one in more distinct repositories than this, even if they have one owner or none.
MAX_REPOSITORIES = 20


def find_matches(text: Column, kind: int) -> Column:
    """The matches of one kind in order: the code points since the match before and in it, and its secret's hash.

    ``item`` is null where the secret is too short.
    """
    _, pattern, group, least = PATTERNS[kind]
    regex = F.lit(pattern)
    matches = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, regex, F.lit(group)).alias("secret"),
                           F.split(text, pattern, -1).alias("gap"))

    def measured(match: Column, number: Column) -> Column:
        long_enough = F.char_length(match["secret"]) >= least
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"), F.char_length(match["gap"]).alias("gap"),
                        F.char_length(match["match"]).alias("length"),
                        F.when(long_enough, F.xxhash64(match["secret"])).alias("item"))

    return F.when(text.rlike(pattern), F.transform(matches, measured)).otherwise(F.array().cast(MATCH))


def place_spans(matches: DataFrame) -> DataFrame:
    """``matches`` with ``start`` and ``end`` in their text, without those that have no ``item``.

    Lengths add up along each row's matches of a kind, so the time grows with their number.
    """
    so_far = Window.partitionBy("_row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(so_far).cast("int")
    return (matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .filter(F.col("item").isNotNull()))


def count_places(candidates: DataFrame) -> DataFrame:
    """Each ``item`` with its distinct ``owners`` and ``repositories``."""
    return candidates.groupBy("item").agg(F.count_distinct("owner").alias("owners"),
                                          F.count_distinct("repository").alias("repositories"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``doc_id`` and ``secrets``: spans with start, kind, end, hash, counts and whether it looks ``live``.

    ``owners`` and ``repositories`` count those that have the secret.  Kinds are
    indexes into ``KINDS``.  Rows without an owner count for none, but
    their repositories count; null texts have no secrets; repeated rows stay
    and count once; other columns are left out.
    """
    text = text_or_empty(docs["text"])
    found = stored(docs.select(
        "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.monotonically_increasing_id().alias("_row"),
        F.concat(*[find_matches(text, kind) for kind in range(len(PATTERNS))]).alias("matches")))
    matches = found.select("owner", "repository", "_row", F.inline("matches"))
    places = count_places(matches.filter(F.col("item").isNotNull()))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    spans = (place_spans(matches.drop("owner", "repository")).join(places, "item").withColumn("live", live)
             .filter((F.col("kind") < BASE_KINDS) | F.col("live")))
    span = F.struct("start", "kind", "end", "item", "owners", "repositories", "live")
    secrets = spans.groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    return found.select("doc_id", "_row").join(secrets, "_row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets"))


def span_names(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, taking its source for the owner and itself for the repository."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), kind).alias(f"n_{KINDS[kind]}") for kind in range(BASE_KINDS)],
        F.sha2(span_names(F.filter("secrets", lambda span: span["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        span_names(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda span: span["live"])).cast("long").alias("n_live"))
