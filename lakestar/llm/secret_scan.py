"""Credential search with corpus-wide ownership frequency.

Fixed patterns find assignments of passwords and keys, access key ids and long hexadecimal
strings.  A pattern alone can't tell a live credential from the sample key that every tutorial
copies, so every value found, and every other credential-shaped one, is also counted over the whole corpus: how many
repositories and how many owners hold it.  A value that one owner alone holds in a few repositories
looks live and is reported as a span of its own; one that many owners share, or that is copied
through many repositories of one owner, is an example.

Everything runs as DataFrame expressions; values leave the scan only as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.common import let, stored

#: kind, pattern, group that holds the value, fewest characters of the value.  In order of kind.
#: A pattern that takes a whole run of characters asks for the fewest itself, so short runs cost nothing;
#: an assignment of a short value must match first, as the text it covers can't hold another match.
#: In a run of any characters ``=`` can only come last: before that it ends a name, which is no part of the value.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("live", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+(?![A-Za-z0-9+/_-])", 0, 20),
]
#: Paths, addresses and names made of ordinary words and short numbers; a random value has digits amid its letters.
WORDS = r"^[/_+-]*+(?:[A-Z]?+[a-z]++[0-9]?+|[0-9]{1,5}+)(?:[/_+-]++(?:[A-Z]?+[a-z]++[0-9]?+|[0-9]{1,5}+))++[/_+=-]*+$"
HELD = ["start", "end", "owners", "repositories"]
BASE_KINDS = [kind for kind, *_ in PATTERNS[:3]]


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Every match as (gap before it, its length, the value's length and hash, looks random)."""
    regex = F.lit(pattern)

    def described(found: Column) -> Column:
        values = F.regexp_extract_all(text, regex, F.lit(group)) if group else found
        return let(
            F.split(text, pattern, -1),
            lambda gaps: let(
                values,
                lambda v: F.transform(
                    found,
                    lambda m, i: F.struct(
                        F.length(F.get(gaps, i)).alias("gap"),
                        F.length(m).alias("length"),
                        F.length(F.get(v, i)).alias("value_length"),
                        F.xxhash64(F.get(v, i)).alias("value"),
                        (F.get(v, i).rlike("[0-9]") & F.get(v, i).rlike("[A-Za-z]") & ~F.get(v, i).rlike(WORDS)).alias("mixed"),
                    ),
                ),
            ),
        )

    empty = F.array().cast("array<struct<gap:int,length:int,value_length:int,value:bigint,mixed:boolean>>")
    return let(F.regexp_extract_all(text, regex, F.lit(0)), lambda found: F.when(F.size(found) > 0, described(found)).otherwise(empty))


def _numbered(column: str, kind: int) -> Column:
    return F.transform(column, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m.alias("m")))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then by kind as listed."""
    ordered = F.sort_array(spans)
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 1, most_repositories: int = 10) -> DataFrame:
    """Credentials in every text, and how widely each credential-shaped value is held.

    Returns one row per row of ``docs``: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    matches of the fixed patterns; ``base``, those matches as ``kind:start:end`` joined by commas;
    ``spans``, the same with the owner-specific values (kind ``live``) among them; ``n_live`` and
    ``n_copied``, how many values of any kind are held by at most ``most_owners`` owners in at
    most ``most_repositories`` repositories, and how many by more; and ``held``, each such value as
    ``start:end:owners:repositories`` joined by commas.  A value that several patterns find at one
    place counts once.  Positions count characters and ends are exclusive.

    ``owner`` and ``repository`` name the columns to count by; a repository belongs to one owner.
    A NULL text is empty; NULL owners count together as one.  Repeated rows get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(F.col(owner)).alias("owner"),
            F.xxhash64(F.col(repository)).alias("repository"),
            *[_matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in PATTERNS],
        ),
        "secrets",
    )
    per_kind = [_numbered(kind, k) for k, (kind, *_) in enumerate(PATTERNS)]
    before = Window.partitionBy("row", "kind").orderBy("i")
    least = F.get(F.array(*[F.lit(least) for *_, least in PATTERNS]), F.col("kind"))
    live = len(BASE_KINDS)
    spans = (
        found.select("row", "owner", "repository", F.explode(F.concat(*per_kind)).alias("x"))
        .select("row", "owner", "repository", "x.kind", "x.i", "x.m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter((F.col("value_length") >= least) & ((F.col("kind") != live) | F.col("mixed")))
    )
    held = (
        spans.groupBy("value", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    base = F.col("kind") < live
    owned = lambda v: (v["owners"] <= most_owners) & (v["repositories"] <= most_repositories)
    place = F.struct((F.col("end") - F.col("value_length")).alias("start"), *HELD[1:])
    per_row = (
        spans.join(held, "value")
        .groupBy("row")
        .agg(
            *[F.count_if(F.col("kind") == k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)],
            F.collect_list(F.when(base, F.struct("start", "kind", "end"))).alias("base"),
            F.collect_set(place).alias("held"),
        )
        .withColumn("owned", F.filter("held", owned))
        .withColumn("n_live", F.size("owned"))
        .withColumn("n_copied", F.size("held") - F.size("owned"))
        .withColumn("spans", F.concat("base", F.transform("owned", lambda v: F.struct(v["start"].alias("start"), F.lit(live).alias("kind"), v["end"].alias("end")))))
    )
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    return found.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce(_joined(F.col("base")), F.lit("")).alias("base"),
        F.coalesce(_joined(F.col("spans")), F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")],
        F.coalesce(F.array_join(F.transform(F.sort_array("held"), lambda v: F.concat_ws(":", *[v[c] for c in HELD])), ","), F.lit("")).alias("held"),
    )
