"""Pseudonymize personal data with realistic surrogates, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from driftload.functions.expressions import once
from driftload.llm import personal_data
from driftload.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    materialize,
    text_columns,
    join_findings,
)
from driftload.llm.personal_data import GIVEN_NAMES, GivenNames
from driftload.llm.surrogate_values import (
    generate_candidate,
    hmac_sha256,
    format_like_mention,
)
from driftload.operators.skew import join_lookup

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_ROUND = 4
_MAX_ATTEMPTS = 256


class PseudonymizedBatch(NamedTuple):
    """Pseudonymized documents and the state needed to keep later batches consistent.

    The ``ledger`` holds the ``kind`` and ``surrogate`` of every entity seen so far. The original
    value is stored only as a keyed ``digest``.
    """

    docs: DataFrame
    ledger: DataFrame


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add the count as ``n_replaced``.

    Detects email and IP addresses, phone, card and social security numbers, and person names that
    start with a title or one of the ``given_names``. Surrogates preserve the original's kind,
    script, gender and format. The entity-to-surrogate mapping is one-to-one and consistent across
    documents; see ``assign_surrogates``. Keep ``key`` secret: anyone who has it can test guesses
    of the original values.

    Only documents containing personal data are shuffled. They remain unredacted in the checkpoint
    directory until it is cleaned; use the result within a ``workspace`` to have them removed.

    Every row is preserved and fully processed, even if its id is null or duplicated. Null and
    empty texts are unchanged, and empty input produces an empty result.
    """
    return pseudonymize_batch(docs, key, None, given_names).docs


def pseudonymize_batch(
    docs: DataFrame,
    key: str,
    ledger: DataFrame | None,
    given_names: GivenNames = GIVEN_NAMES,
) -> PseudonymizedBatch:
    """Run ``replace_personal_data`` incrementally. Pass ``ledger=None`` for the first batch.

    Given the ledger and key from previous batches, known entities keep their surrogates and new
    entities get unused ones. The key alone cannot guarantee this, as collisions differ by batch. A
    new entity that happens to equal an earlier surrogate is replaced like any other.
    """
    has_pii = personal_data.has_personal_data(col("text"), given_names)
    pii_docs = materialize(docs.where(has_pii))
    texts = select_keyed_texts(pii_docs).withColumn(
        "people", once(personal_data.people(col("text"), given_names))
    )
    mentions = materialize(_extract_mentions(texts))
    entities = _extract_entities(texts, mentions, given_names)
    surrogates = assign_surrogates(entities, key, given_names, ledger)
    formatted_surrogate = format_like_mention(
        col("mention"), col("kind"), col("surrogate")
    )
    replacement = when(isnull("kind"), col("mention")).otherwise(formatted_surrogate)
    findings = (
        join_lookup(mentions, surrogates, _ENTITY_KEY, "left")
        .groupBy(*ROW_KEY)
        .agg(
            struct(
                sort_array(
                    collect_set(struct("place", replacement.alias("new"), "kind"))
                ).alias("mentions"),
                collect_set("pattern")[0].alias("pattern"),
            ).alias("finding")
        )
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        gaps = split("text", finding.pattern)
        segments = zip_with(
            gaps, finding.mentions.new, lambda gap, new: concat_ws("", gap, new)
        )
        n_replaced = size(array_compact(finding.mentions.kind)).cast("long")
        return text_columns(docs, array_join(segments, "")) | {"n_replaced": n_replaced}

    unchanged_docs = docs.where(~has_pii).withColumns(
        text_columns(docs, col("text")) | {"n_replaced": lit(0).cast("long")}
    )
    ledger_entries = _with_digest(surrogates, "value", key).select(
        "kind", "digest", "surrogate"
    )
    return PseudonymizedBatch(
        unchanged_docs.union(
            join_findings(pii_docs, materialize(findings), build_output_columns)
        ),
        (
            ledger_entries
            if ledger is None
            else ledger.unionByName(ledger_entries).distinct()
        ),
    )


def assign_surrogates(
    entities: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``. Names also need a ``role``.

    Candidates depend only on the key and the entity. Each entity takes its first candidate that
    does not collide with a real entity of the same kind or an assigned surrogate. If several
    entities pick the same candidate, the smallest value gets it and the others retry. Raises
    ``ValueError`` if a format has too few unused values. Entities in ``ledger`` are treated as
    real entities with surrogates already assigned.
    """
    pending = entities = materialize(entities)
    reserved = entities.select("kind", col("value").alias("surrogate"))
    assigned = entities.select(*_ENTITY_KEY, col("value").alias("surrogate")).limit(0)
    if ledger is not None:
        known_entities = _with_digest(entities, "value", key).join(
            ledger, ["kind", "digest"]
        )
        assigned = materialize(known_entities.select(*assigned.columns))
        pending = materialize(entities.join(assigned, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(ledger.select("kind", "surrogate"))
    seed = hmac_sha256(key, concat_ws("\n", *_ENTITY_KEY, "attempt"))
    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_ROUND):
        if pending.isEmpty():
            return assigned
        attempts = explode(
            lit(list(range(first_attempt, first_attempt + _ATTEMPTS_PER_ROUND)))
        )
        candidates = materialize(
            pending.withColumn("attempt", attempts)
            .withColumn("seed", seed)
            .select(
                *_ENTITY_KEY,
                "attempt",
                generate_candidate(given_names).alias("surrogate"),
            )
        )
        if ledger is not None:
            candidates = _with_digest(candidates, "surrogate", key).join(
                ledger, "digest", "left_anti"
            )
        accepted = materialize(
            candidates.join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy(*_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(accepted)
        reserved = reserved.union(accepted.drop("value"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
    if unassigned := pending.first():
        raise ValueError(
            f"There are too few free values to give every {unassigned.kind} a surrogate."
        )
    return assigned


def _with_digest(df: DataFrame, value_col: str, key: str) -> DataFrame:
    return df.withColumn("digest", hmac_sha256(key, concat_ws("\n", "kind", value_col)))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention, indexed by ``place``. Only a text's first row has ``pattern``."""
    matches = posexplode(regexp_extract_all("text", "pattern", 0)).alias(
        "place", "mention"
    )
    return (
        texts.withColumn("pattern", personal_data.mention_pattern(col("people")))
        .select(*ROW_KEY, "pattern", matches)
        .withColumn("pattern", when(col("place") == 0, col("pattern")))
        .withColumn("kind", personal_data.classify_mention(col("mention")))
        .withColumn(
            "value", personal_data.normalize_mention(col("mention"), col("kind"))
        )
    )


def _extract_entities(
    texts: DataFrame, mentions: DataFrame, given_names: GivenNames
) -> DataFrame:
    """Return distinct entities. A word used as a given name in any text counts as one in all."""
    person = col("person")
    position = col("place")
    word = col("word")
    role = personal_data.name_role(person, position, word, given_names)
    given_name_entities = (
        texts.select(explode("people").alias("person"))
        .select(
            "person",
            posexplode(personal_data.name_words(person)).alias("place", "word"),
        )
        .withColumns({"kind": lit("name"), "role": role})
        .select(
            "kind",
            personal_data.normalize_mention(word, col("kind")).alias("value"),
            "role",
        )
        .where("role != 'family'")
    )
    return (
        mentions.where("kind IS NOT NULL")
        .select(*_ENTITY_KEY)
        .unionByName(given_name_entities, allowMissingColumns=True)
        .groupBy(*_ENTITY_KEY)
        .agg(coalesce(F.min("role"), lit("family")).alias("role"))
    )
