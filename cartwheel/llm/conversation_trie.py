"""The tree of common beginnings of conversations.

A node stands for all conversations that start with the same turns. Each turn
has an id of 16 bytes, so a conversation is a string of bytes, and an adaptive
radix tree finds what the strings share. Only places between two turns are nodes
of the result; the tree's own nodes may lie inside an id.

Conversations are sorted by these strings and cut into stretches, each with a
tree of its own. A node that other stretches may hold as well lies on the path of
a stretch's first or last conversation. Only those few are put together
afterwards, so a beginning that most conversations share costs no task more than
its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import map_arrow, stored
from cartwheel.llm.radix_tree import Node, insert

# Bytes of a turn's id.
ID_BYTES = 16
# Conversation ids written together before they are hashed.
IDS_PER_BLOCK = 1 << 16
PARTS = ("chunk long, place long, depth long, parent_place long, node string, parent_node string, on_first boolean, on_last boolean, "
         "tail boolean, turn_bytes long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, sequence string")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ids and sizes of its turns, and a digest of the ids."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)))).alias("id"), F.octet_length(text).alias("size"))
    grouped = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        grouped = conversations.select("conv_id").filter("conv_id is not null").distinct().join(grouped, "conv_id", "left")
    turns_of = F.coalesce("turns", F.array().cast(grouped.schema["turns"].dataType))
    out = grouped.select("conv_id", F.transform(turns_of, lambda t: t["id"]).alias("ids"), F.transform(turns_of, lambda t: t["size"]).alias("sizes"))
    return out.withColumn("sequence", F.md5(F.array_join(F.transform("ids", F.hex), "")))


def path_digests(key: bytes) -> list[str]:
    """A digest of each beginning of ``key`` that ends between turns."""
    state, out = hashlib.md5(), []
    for at in range(0, len(key) + 1, ID_BYTES):
        out.append(state.hexdigest())
        state.update(key[at:at + ID_BYTES])
    return out


def tree_rows(chunk: int, keys: list[bytes], values: list[tuple]) -> list[tuple]:
    """The nodes of some conversations, given as sorted keys with values (conv_id, count, sequence, sizes)."""
    root = Node(b"")
    for key, value in zip(keys, values):
        insert(root, key, value)
    depth, parent, size, conv, count, ends = [0], [-1], [0], [None], [0], [None]
    below = [(root, 0, 0)]
    while below:  # parents first, children in the order of their bytes
        node, at, last = below.pop()
        end = at + len(node.path)
        for turn in range(at // ID_BYTES + 1, end // ID_BYTES + 1):
            depth.append(turn)
            parent.append(last)
            size.append(node.sample[3][turn - 1])
            conv.append(None)
            count.append(0)
            ends.append(None)
            last = len(depth) - 1
        if node.value is not None:
            conv[last], count[last], ends[last], _ = node.value
        below += [(child, end, last) for child in node.ordered()][::-1]
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    tail = len(depth) - 1  # whether the last conversation goes on is for the next stretch to say
    for i in range(tail, -1, -1):
        leaves[i] += children[i] == 0 and i != tail
        saved[i] += (count[i] - 1) * size[i]
        if i:
            p = parent[i]
            conv[p] = conv[i] if conv[p] is None else min(conv[p], conv[i])
            count[p] += count[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    nodes = dict(enumerate(path_digests(keys[0])))
    first = len(nodes)
    i, digests, on_last = tail, path_digests(keys[-1]), set()
    while i >= 0:
        nodes[i] = digests[depth[i]]
        on_last.add(i)
        i = parent[i]
    return [(chunk, i, depth[i], parent[i], nodes.get(i), nodes.get(parent[i]), i < first, i in on_last, i == tail, size[i], conv[i],
             conv[parent[i]] if i and parent[i] not in nodes else None, count[i], children[i], leaves[i], saved[i], ends[i])
            for i in range(len(depth))]


def partial_trees(distinct: DataFrame) -> DataFrame:
    """The nodes of every stretch; those that others may hold have a ``node`` digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            rows = tree_rows((columns["part"][0] << 32) + number, [b"".join(ids) for ids in columns["ids"]],
                             list(zip(columns["conv_id"], columns["n"], columns["sequence"], columns["sizes"])))
            for at in range(0, len(rows), 50_000):
                part = list(zip(*rows[at:at + 50_000]))
                kinds = [field.split() for field in PARTS.split(", ")]
                types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
                yield pa.RecordBatch.from_arrays([pa.array(values, types[kind]) for values, (_, kind) in zip(part, kinds)], [name for name, _ in kinds])

    ordered = distinct.repartitionByRange("ids").sortWithinPartitions("ids").withColumn("part", F.spark_partition_id().cast("long"))
    return map_arrow(ordered, run, PARTS)


def joined_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that several stretches may hold, each with the figures of all of them: one row per stretch and node.

    A stretch counts all of its nodes as new. Those that an earlier stretch holds
    too lead from the root down its first path, and are taken back here.
    """
    edge = parts.filter("node is not null")
    seen = edge.groupBy("node").agg(F.min("chunk").alias("first_chunk"), F.count(F.lit(1)).alias("chunks"))
    chunk = Window.partitionBy("chunk")
    again = F.col("chunk") > F.col("first_chunk")
    below = F.sum(F.when(again, F.col("turn_bytes")).otherwise(0)).over(chunk.orderBy(F.desc("depth")))
    deepest = F.max(F.when(again, F.col("depth"))).over(chunk)
    is_leaf = F.max((F.col("tail") & (F.col("chunks") == 1)).cast("long")).over(chunk)
    edge = edge.join(seen, "node").withColumn("again_bytes", below).withColumn("deepest", deepest).withColumn("tail_leaf", is_leaf)
    return edge.groupBy("node", "parent_node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.coalesce((F.col("on_first") & (F.col("depth") < F.col("deepest"))).cast("long"), F.lit(0))).alias("n_children"),
        F.sum(F.col("n_leaves") + F.when(F.col("on_last"), F.col("tail_leaf")).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_bytes") + F.when(F.col("on_first"), F.col("again_bytes")).otherwise(0)).alias("saved_bytes"),
        F.max("sequence").alias("sequence"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of common beginnings, and where each conversation ends in it.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` (conv_id) may
    add some without turns, which end at the root. Returns two tables:

    - nodes: conv_id (the smallest of those that pass), depth in turns,
      parent_conv_id, n_convs, n_children, n_leaves (nodes without children, at
      or below the node), saved_bytes (text that is stored once instead of once
      per conversation, at or below the node), sequence (null where none ends);
    - ends: conv_id, sequence.

    A null role or text counts as empty. Turns go by number, null first; turns of
    one number stay apart, in an order of their own. Rows without a conversation
    are left out, further columns are not looked at, and without conversations
    there are no nodes.
    """
    whole = stored(sequences(turns, conversations), "conversations")
    distinct = whole.groupBy("sequence", "ids", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    parts = stored(partial_trees(distinct), "tree-parts")
    joined = stored(joined_nodes(parts), "joined-nodes")
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    smallest = joined.select("node", F.col("conv_id").alias("joined_conv_id"))
    top = joined.join(smallest.withColumnRenamed("node", "parent_node"), "parent_node", "left").withColumnRenamed("joined_conv_id", "parent_conv_id")
    # a parent is looked up per stretch, so no node's children meet in one task
    parents = parts.filter("node is not null").join(smallest, "node").select("chunk", F.col("place").alias("parent_place"), "joined_conv_id")
    rest = parts.filter("node is null").join(parents, ["chunk", "parent_place"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "joined_conv_id"))
    return top.select(out).unionByName(rest.select(out)), whole.select("conv_id", "sequence")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end together, in ascending order, joined by commas.

    Ids are first written in blocks, then hashed block after block, so no list of
    all of them is ever held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
                if sequence != current:
                    done.append((current, state.hexdigest()))
                    current, state = sequence, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield table([row for row in done if row[0] is not None])
        yield table([(current, state.hexdigest())] if current is not None else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)], ["sequence", "ends_sha256"])

    blocks = ends.groupBy("sequence", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
    return map_arrow(ordered, run, "sequence string, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(digests_of_ends(ends), "sequence", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
