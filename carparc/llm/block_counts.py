"""Compute corpus-wide counts per key and return them to every block that contains the key.

This is a grouped sum joined back to its input, for keys as numerous as the words in the corpus. Each block
pre-aggregates its keys, so even a hot key is shuffled only once per block. Keys are sorted and packed into
one request per shard of the key space. Responses preserve that order, so they omit the keys. Blocks and
responses are stored in identically bucketed tables, so later passes read them without a shuffle.

A larger corpus has more shards and therefore smaller messages. Tasks process messages as whole columns, so
even at one key per message the cost remains that of a grouped sum and a join.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftrightunsigned

from carparc.llm.arrays import distinct_hashes, lengths_to_offsets
from carparc.llm.packing import pack_runs, unpack_runs
from carparc.operators.scratch import new_scratch_path

# Block addresses are non-negative; shard n has address -1 - n.
_MESSAGE_SCHEMA = "address long, sender long, topic int, size int, numbers binary"
_REQUEST_SCHEMA = "address long, sender long, size int, keys binary, counts binary"

# Shuffle files are not needed once responses are written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Called with a block's row and one array of received values for each topic so far.
BlockFunction = Callable[[pa.Table, list[np.ndarray]], object]


@dataclass(frozen=True)
class Blocks:
    """Block rows keyed by ``address``, along with the messages sent to the blocks and ``shards``."""

    rows: DataFrame
    messages: DataFrame
    mail_path: str
    buckets: int
    shards: int = 1
    topics: int = 0

    @classmethod
    def store(cls, rows: DataFrame) -> "Blocks":
        """Assign each row a unique address and write the rows to the checkpoint directory."""
        spark = rows.sparkSession
        # Use several buckets per input task so that few blocks share a bucket.
        target_buckets = 4 * max(
            spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
        )
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        path = new_scratch_path(spark, "blocks")
        indexed_df = rows.withColumn("address", monotonically_increasing_id())
        stored_df = _append_bucketed(indexed_df, f"{path}/rows", n_buckets)
        return cls(
            stored_df,
            spark.createDataFrame([], _MESSAGE_SCHEMA).limit(0),
            f"{path}/messages",
            n_buckets,
        )

    def map(self, func: BlockFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each block and its received values, and combine the resulting Arrow tables."""
        topics = self.topics

        def apply_to_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by([("sender", "descending")])
            return func(
                block,
                [
                    _unpack_numbers(_filter_by_topic(messages, topic))
                    for topic in range(topics)
                ],
            )

        messages_by_block = self.messages.where("address >= 0").groupBy("address")
        return (
            self.rows.groupBy("address")
            .cogroup(messages_by_block)
            .applyInArrow(apply_to_block, schema)
        )

    def count(self, count_keys: BlockFunction, min_count: int) -> "Blocks":
        """Sum per-block counts. ``count_keys`` must return distinct, ascending 64-bit hashes and their counts.

        On a new topic, each block receives the total for each of its keys, or 0 if it is below ``min_count``.
        The total is negated for exactly one block per key, which marks that block as the key's owner.
        """
        topic = self.topics
        n_shards = np.uint64(self.shards)

        def build_requests(block: pa.Table, received: list[np.ndarray]) -> pa.Table:
            keys, counts = count_keys(block, received)
            shard_ids = ((keys >> np.uint64(32)) * n_shards >> np.uint64(32)).view(
                np.int64
            )
            run_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            sizes = np.diff(run_starts, append=len(keys)).astype(np.int32)
            header = {
                "address": -1 - shard_ids[run_starts],
                "sender": pa.repeat(block["address"][0], len(sizes)),
            }
            return pa.table(
                header
                | {
                    "size": sizes,
                    "keys": pack_runs(keys, sizes),
                    "counts": pack_runs(counts, sizes),
                }
            )

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            # Sort so that a retried task picks the same owners.
            requests = requests.sort_by("sender")
            shard, blocks, sizes = (
                requests[name].to_numpy() for name in ("address", "sender", "size")
            )
            keys, key_indices = distinct_hashes(
                unpack_runs(requests["keys"], sizes, np.uint64)
            )
            totals = np.bincount(
                key_indices, unpack_runs(requests["counts"], sizes, np.int64)
            ).astype(np.int64)
            is_frequent = totals >= min_count
            responses = (totals * is_frequent)[key_indices]
            owners = np.empty(len(keys), np.intp)
            owners[key_indices] = np.arange(len(key_indices))
            responses[owners] *= -1
            # Save shard state for ``notify``: the keys that met ``min_count`` and each block's indices into them.
            key_state = _build_messages(
                shard[:1],
                shard[:1],
                topic,
                keys[is_frequent],
                is_frequent.sum(keepdims=True),
            )
            index_deltas = np.diff(
                (np.cumsum(is_frequent) - 1)[key_indices[responses != 0]], prepend=0
            )
            frequent_per_block = np.add.reduceat(
                responses != 0, lengths_to_offsets(sizes)[:-1], dtype=np.int32
            )
            index_state = _build_messages(
                shard, blocks, topic, index_deltas, frequent_per_block
            )
            return pa.concat_tables(
                [
                    _build_messages(blocks, shard, topic, responses, sizes),
                    key_state,
                    index_state,
                ]
            )

        return self._deliver(
            self.map(build_requests, _REQUEST_SCHEMA)
            .groupBy("address")
            .applyInArrow(aggregate_shard, _MESSAGE_SCHEMA),
            topics=1,
        )

    def reached(self, topic: int) -> int:
        """Return the number of distinct keys that met ``min_count`` in the given count topic."""
        return (
            self.messages.where(f"address = sender AND topic = {topic}")
            .agg(F.sum("size"))
            .first()[0]
            or 0
        )

    def notify(self, values_df: DataFrame, counts: int) -> "Blocks":
        """Send each row's double ``value`` to the blocks with a total for its ``key`` in the first ``counts`` topics.

        Adds one topic per count. For each nonzero total, it holds the value's raw bits, or 0 if there is no match.
        """
        first_topic = self.topics

        def look_up_values(state: pa.Table, lookup: pa.Table) -> pa.Table:
            messages, state = [], state.sort_by("sender")
            key_index = pd.Index(lookup["key"].to_numpy())
            values = np.append(lookup["value"].to_numpy(), 0.0)
            is_key_state = state["sender"].to_numpy() < 0
            key_state = state.filter(is_key_state)
            index_state = state.filter(~is_key_state)
            for topic in range(counts):
                key_values = values[
                    key_index.get_indexer(
                        _unpack_numbers(_filter_by_topic(key_state, topic))
                    )
                ]
                index_deltas = _filter_by_topic(index_state, topic)
                shard, blocks, sizes = (
                    index_deltas[name].to_numpy()
                    for name in ("address", "sender", "size")
                )
                block_values = key_values[np.cumsum(_unpack_numbers(index_deltas))]
                messages.append(
                    _build_messages(
                        blocks, shard, first_topic + topic, block_values, sizes
                    )
                )
            return pa.concat_tables(messages)

        shard_id = shiftrightunsigned(shiftrightunsigned("key", 32) * self.shards, 32)
        state_by_shard = self.messages.where(
            f"address < 0 AND topic < {counts}"
        ).groupBy("address")
        cogrouped = state_by_shard.cogroup(
            values_df.withColumn("address", -1 - shard_id).groupBy("address")
        )
        return self._deliver(
            cogrouped.applyInArrow(look_up_values, _MESSAGE_SCHEMA), topics=counts
        )

    def _deliver(self, messages: DataFrame, topics: int) -> "Blocks":
        all_messages = _append_bucketed(
            messages.repartition(self.buckets, "address"), self.mail_path, self.buckets
        )
        return replace(self, messages=all_messages, topics=self.topics + topics)


def _append_bucketed(rows: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Append rows to the dataset at ``path``, bucketed by ``address``, and return the full dataset."""
    spark = rows.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    table_ddl = f"({rows.schema.toDDL()}) USING parquet CLUSTERED BY (address) INTO {n_buckets} BUCKETS"
    spark.sql(f"CREATE TABLE {table_name} {table_ddl} LOCATION {{path}}", path=path)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    try:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        rows.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        # The table is external, so only its catalog entry is dropped. The DataFrame keeps its files and bucketing.
        spark.sql(f"DROP TABLE {table_name}")


def _build_messages(
    recipients: np.ndarray,
    senders: np.ndarray,
    topic: int,
    numbers: np.ndarray,
    sizes: np.ndarray,
) -> pa.Table:
    """Build one message for each non-empty run of ``numbers``."""
    header = {
        "address": recipients,
        "sender": senders,
        "topic": np.full(len(sizes), topic, np.int32),
    }
    return pa.table(
        header | {"size": sizes.astype(np.int32), "numbers": pack_runs(numbers, sizes)}
    ).filter(sizes > 0)


def _filter_by_topic(messages: pa.Table, topic: int) -> pa.Table:
    return messages.filter(messages["topic"].to_numpy() == topic)


def _unpack_numbers(messages: pa.Table) -> np.ndarray:
    return unpack_runs(messages["numbers"], messages["size"].to_numpy(), np.int64)
