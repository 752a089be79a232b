"""Replace PII with surrogates that preserve readability and referential integrity.

An entity maps to the same surrogate in every document, regardless of formatting. Surrogates are
unique per entity and never equal a real value in the corpus. Spark checks the distinct entities for
collisions and retries those that collide. Surrogates are derived deterministically from the secret
key, so only the few retries need to be joined back to the documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from rosterlake.llm.entities import EntityMention, detect_mentions, replace_mentions
from rosterlake.llm.frames import broadcast_if_small, job_steps
from rosterlake.llm.surrogates import SurrogateGenerator, match_mention_format
from rosterlake.operators.joins import union_batches
from rosterlake.session import Materializer, materialize

_MENTION_SCHEMA = pa.schema(
    {"lot": pa.int64(), "tag": pa.binary(), "kind": pa.string(), "value": pa.string()}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, stop: int>>"
)


def with_surrogates(
    documents: DataFrame,
    secret: bytes,
    text: str = "text",
    spans: str | None = "pii_spans",
) -> DataFrame:
    """Replace each entity that the `entities` module detects in `text` with a surrogate.

    All rows and columns are preserved. Texts without entities, including null and empty ones, are
    unchanged, and duplicate rows are rewritten identically. Unless `spans` is None, a column of
    that name is added or replaced with each surrogate's `kind` and its `start` and `stop` character
    offsets in the new text.

    The result is deterministic for a given `secret` and corpus. Anyone with the secret can test
    guesses of the original values. Those values remain in the checkpoint directory until this
    function returns.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    surrogates = SurrogateGenerator(secret)
    # Use a content hash as the join key, so each key covers the entities of only one text.
    text_hash = xxhash64(col(text).cast("string")).alias("lot")
    keyed_documents = documents.select(
        text_hash, struct(documents["*"]).alias("document")
    )
    original_text = col("document")[text].cast("string")
    with job_steps(documents.sparkSession) as store:
        mentions = store(
            keyed_documents.select("lot", original_text.alias("text")).mapInArrow(
                partial(_extract_mentions, surrogates),
                "lot long, tag binary, kind string, value string",
            )
        )
        attempts = _resolve_surrogate_collisions(
            mentions.select("tag", "kind", "value").distinct(), surrogates, store
        )
        retries = attempts.filter("attempt > 0")
        retried_mentions = materialize(
            mentions.select("lot", "tag").join(retries, "tag")
        )
    retries_by_document = retried_mentions.groupBy("lot").agg(
        collect_set(struct("tag", "attempt")).alias("attempts")
    )

    @arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        return _rewrite_texts(surrogates, texts, attempts)

    document = col("document").withField(text, coalesce("new.text", original_text))
    if spans:
        document = document.withField(spans, col("new.spans"))
    return (
        keyed_documents.join(
            broadcast_if_small(retries_by_document, retried_mentions.count()),
            "lot",
            "left",
        )
        .withColumn("new", rewrite.asNondeterministic()(original_text, "attempts"))
        .select(document.alias("document"))
        .select("document.*")
    )


def _extract_mentions(
    surrogates: SurrogateGenerator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_hashes = batch["lot"].to_numpy()
        records = [
            {
                "lot": text_hashes[row],
                "tag": surrogates.tag(kind, value),
                "kind": kind,
                "value": value,
            }
            for row, _, mentions in detect_mentions(batch["text"])
            for kind, value in {(mention.kind, mention.value) for mention in mentions}
        ]
        yield pa.RecordBatch.from_pylist(records, _MENTION_SCHEMA)


def _resolve_surrogate_collisions(
    entities: DataFrame, surrogates: SurrogateGenerator, store: Materializer
) -> DataFrame:
    """Return the first `attempt` that yields an unused surrogate for each entity `tag`.

    If several entities generate the same unused surrogate in one round, the smallest tag gets it.
    Surrogates grow longer after a few attempts, so the loop terminates even if a format's values
    are exhausted.
    """

    @arrow_udf("string")
    def generate_surrogates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(surrogates.invent, *columns), pa.string())

    # Stop Spark pushing the join below the UDF, which makes a second worker evaluate it again.
    generate_surrogates = generate_surrogates.asNondeterministic()
    pending = entities
    used_values = entities.select(col("value").alias("surrogate"))
    resolved = []
    for attempt in itertools.count():
        assigned = store(
            pending.select(
                "tag",
                generate_surrogates("kind", "value", lit(attempt)).alias("surrogate"),
            )
            .join(used_values, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min("tag").alias("tag"))
        )
        resolved.append(assigned.select("tag", lit(attempt).alias("attempt")))
        used_values = used_values.union(assigned.select("surrogate"))
        pending = store(pending.join(assigned, "tag", "left_anti"))
        if pending.isEmpty():
            return union_batches(resolved)


def _rewrite_texts(
    surrogates: SurrogateGenerator, texts: pa.Array, attempts: pa.Array
) -> pa.Array:
    """Return a `_REWRITTEN_SCHEMA` struct per text. Unchanged text is null to avoid resending it."""
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row, text, mentions in detect_mentions(texts):
        attempt_by_tag = {
            entry["tag"]: entry["attempt"] for entry in attempts[row].as_py() or []
        }
        replacements: dict[EntityMention, str] = {}
        offset = 0
        for mention in mentions:
            start, stop, kind, value = mention
            surrogate = surrogates.invent(
                kind, value, attempt_by_tag.get(surrogates.tag(kind, value), 0)
            )
            replacements[mention] = replacement = match_mention_format(
                text[start:stop], kind, surrogate
            )
            spans[row].append((kind, start + offset, start + offset + len(replacement)))
            offset += len(replacement) - (stop - start)
        rewritten[row] = replace_mentions(text, replacements)
    fields = {
        "text": pa.array(rewritten, pa.string()),
        "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.record_batch(fields).to_struct_array()
