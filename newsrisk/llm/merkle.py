"""Build a Merkle manifest of a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources. The trees are evaluated by time-forward
processing (Chiang et al., 1995), which avoids node lookups. A node's label is ``(end, level)``, where ``end`` is the
leaf position at which its span ends, so children sort before their parent. Nodes exchange messages through a priority
queue ordered by the receiver's label. A forward pass sends each digest to the parent, and a reverse pass propagates
the proofs down to the children.

Most of the queue is backed by Spark's external sort, so a task holds only the few messages it sent itself in memory.
To process one tree in parallel, it is partitioned into tiles: subtrees a few levels deep, whose roots form the bottom
level of the next tier.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from newsrisk.llm.corpus import null_safe_join_key
from newsrisk.operators.groups import get_shuffle_partitions, with_positions
from newsrisk.sources.folders import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")

_PROOF_STEPS_SCHEMA = "array<struct<before string, after string>>"
_INNER_NODE_SCHEMA = "tree string, height int, end long, level int, digest string, children array<string>"
_NODES_PER_BATCH = 10_000

NodeLabel = tuple[int, int]


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and levels per tile. Only ``arity`` affects the digests."""

    arity: int = 3
    tile_levels: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                "A node needs two or more children, and a tile one or more levels."
            )

    def parent(self, end: int, level: int) -> NodeLabel:
        """Return the label of a node's parent."""
        return end + -end % self.arity ** (level + 1), level + 1

    def child(self, end: int, level: int, child_index: int) -> NodeLabel:
        """Return the label of a node's child at the given zero-based index."""
        return (
            end - (self.arity - 1 - child_index) * self.arity ** (level - 1),
            level - 1,
        )

    def height(self, leaf_count: Column) -> Column:
        """Return the level of the root of a tree with ``leaf_count`` leaves."""
        spans = [self.arity**level for level in range(63) if self.arity**level < 2**63]
        return F.size(F.filter(F.lit(spans), lambda span: span < leaf_count))


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<value>``, or as ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    keep: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return the ``MANIFEST_COLUMNS`` and the pass-through columns in ``keep`` for each row of ``docs``.

    Each source's leaves are sorted by ``doc_id`` and numbered in ``position``. Every group of ``arity`` nodes (the last
    may be smaller) is replaced by the SHA-256 of their hex digests until only the ``subroot`` remains. The subroots,
    sorted by source in byte order, are combined into the ``root`` in the same way. ``proof`` has one step per level up
    to the root, holding the sibling digests ``before`` and ``after`` the node.

    Null and empty fields hash differently, and long texts are not truncated. Null sources and IDs sort first. Rows
    with the same ID are sorted by digest, and each duplicate row gets its own leaf. Other columns are ignored, as are
    ``keep`` columns that collide with a manifest column. Empty input has no root and returns an empty DataFrame.
    """
    keep = [name for name in keep if name not in MANIFEST_COLUMNS]
    tree = F.col("source").cast("string").alias("tree")
    payload = F.struct("doc_id", *keep).alias("cargo")
    hashed_rows = materialize(
        docs.select(tree, leaf_digest(fields).alias("digest"), payload), "merkle-leaves"
    )
    source_tiers = _build_tiers(hashed_rows, ["cargo.doc_id", "digest"], shape)

    subroots = _root_nodes(source_tiers).select(
        F.lit("").alias("tree"), "digest", F.struct("*").alias("cargo")
    )
    corpus_tiers = _build_tiers(subroots, ["cargo.tree"], shape)
    root_node = _root_nodes(corpus_tiers).withColumn(
        "proof", _proof_struct(F.array().cast(_PROOF_STEPS_SCHEMA))
    )
    subroots_with_proofs = _attach_proofs(corpus_tiers, root_node, shape).select(
        "cargo.*", _proof_struct(F.col("proof.steps"))
    )

    root = F.lit(root_node.agg(F.max("digest")).first()[0]).cast("string")
    leaves = _attach_proofs(
        source_tiers, materialize(subroots_with_proofs, "merkle-subroots"), shape
    )
    columns = [
        "cargo.doc_id",
        "tree",
        F.col("end") - 1,
        "digest",
        "proof.subroot",
        root,
        "proof.steps",
    ]
    return leaves.select(*columns, *(F.col("cargo")[name] for name in keep)).toDF(
        *MANIFEST_COLUMNS, *keep
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of a corpus against a trusted ``root``, using a manifest that may be untrusted.

    Returns one row per ``doc_id`` and ``leaf`` on either side, with the number of rows in the copy (``found``) and of
    leaves with a valid proof (``proven``). The counts match and ``verified`` is true unless rows were modified, added
    or removed. Missing rows are detected only if the manifest lists them, so its row count must also be trusted. Null
    IDs match each other.
    """
    has_valid_proof = compute_root_from_proof("leaf") == F.lit(root)
    valid_leaves = (
        manifest.where(has_valid_proof)
        .select("doc_id", "leaf", F.xxhash64("proof"))
        .distinct()
    )
    sides = [docs.select("doc_id", leaf_digest(fields).alias("leaf")), valid_leaves]
    doc_keys, manifest_keys = (
        side.select(null_safe_join_key(side, "doc_id", "leaf").alias("row"))
        for side in sides
    )
    all_keys = doc_keys.withColumn("in_copy", F.lit(True)).union(
        manifest_keys.withColumn("in_copy", F.lit(False))
    )
    counts = all_keys.groupBy("row").agg(
        F.count_if("in_copy").alias("found"),
        F.count_if(~all_keys.in_copy).alias("proven"),
    )
    return counts.select(
        "row.*",
        "found",
        "proven",
        (F.col("found") == F.col("proven")).alias("verified"),
    )


class NodePriorityQueue:
    """A priority queue of ``(receiver, sender, digest)`` messages, mostly backed by a presorted stream read once."""

    def __init__(self, sorted_messages: Iterator[tuple[NodeLabel, NodeLabel, str]]):
        self._stored, self._heap = sorted_messages, []
        self._refill()

    def send(self, receiver: NodeLabel, sender: NodeLabel, digest: str) -> None:
        """Enqueue a message for a node that has not been processed yet."""
        heappush(self._heap, (receiver, sender, digest, False))

    def __iter__(self) -> Iterator[tuple[NodeLabel, list[str]]]:
        """Yield each receiver in label order, with its digests ordered by sender."""
        while self._heap:
            receiver, digests = self._heap[0][0], []
            while self._heap and self._heap[0][0] == receiver:
                *_, digest, from_stream = heappop(self._heap)
                digests.append(digest)
                if from_stream:
                    self._refill()
            yield receiver, digests

    def _refill(self) -> None:
        if message := next(self._stored, None):
            heappush(self._heap, (*message, True))


def _build_tiers(
    rows: DataFrame, order: list[str], shape: TreeShape
) -> list[DataFrame]:
    """Build each ``tree`` over ``rows``, tier by tier. Only the first tier, the leaves, has the ``cargo`` payload."""
    label_columns = (F.col("position") + 1).alias("end"), F.lit(0).alias("level")
    numbered_rows = with_positions(rows, ["tree"], order)
    tiers = [
        numbered_rows.select(
            "tree",
            shape.height(F.col("size")).alias("height"),
            *label_columns,
            "digest",
            "cargo",
        )
    ]
    max_height = (
        rows.groupBy("tree").count().agg(shape.height(F.max("count"))).first()[0]
    )
    schema = StructType.fromDDL(_INNER_NODE_SCHEMA)
    for bottom in range(0, max_height, shape.tile_levels):
        tiled_nodes = _repartition_by_tile(
            _non_root_nodes(tiers[-1], bottom).select(*schema.names[:-1]), bottom, shape
        )
        build_parents = partial(
            _build_parent_nodes,
            top=bottom + shape.tile_levels,
            shape=shape,
            row_type=to_arrow_type(schema),
        )
        parents = tiled_nodes.sortWithinPartitions("tree", "end").mapInArrow(
            build_parents, schema
        )
        tiers.append(materialize(parents, "merkle-nodes"))
    return tiers


def _build_parent_nodes(
    batches: Iterable[pa.RecordBatch], top: int, shape: TreeShape, row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Compute all ancestors up to level ``top`` from each tile's bottom nodes, which must be sorted by label."""

    def generate_parents() -> Iterator[tuple]:
        nodes = (node for batch in batches for node in zip(*batch.to_pydict().values()))
        for (tree, height), tree_nodes in groupby(nodes, lambda node: node[:2]):
            queue = NodePriorityQueue(
                (shape.parent(*node[2:4]), node[2:4], node[4]) for node in tree_nodes
            )
            for label, children in queue:
                digest = hashlib.sha256("".join(children).encode()).hexdigest()
                if label[1] < min(top, height):
                    queue.send(shape.parent(*label), label, digest)
                yield tree, height, *label, digest, children

    return (
        pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        for rows in batched(generate_parents(), _NODES_PER_BATCH)
    )


def _attach_proofs(
    tiers: list[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate the proofs of ``roots`` down through ``tiers`` and return the leaves with a ``proof`` column."""
    level = F.col("level")
    nodes_with_proofs = roots.limit(0)
    for tier_index in reversed(range(1, len(tiers))):
        bottom = (tier_index - 1) * shape.tile_levels
        top = tier_index * shape.tile_levels
        inner_nodes = tiers[tier_index].where(level < F.least(F.lit(top), "height"))
        tier_roots = roots.where(level.between(bottom + 1, top))
        tiled_nodes = _repartition_by_tile(
            _union_by_name(
                tier_roots,
                nodes_with_proofs,
                inner_nodes,
                _non_root_nodes(tiers[tier_index - 1], bottom),
            ),
            bottom,
            shape,
        )
        reverse_sorted = tiled_nodes.sortWithinPartitions(
            "tree", F.desc("end"), F.desc("level")
        )
        nodes_with_proofs = reverse_sorted.mapInArrow(
            partial(_propagate_proofs, bottom=bottom, shape=shape), tiled_nodes.schema
        )
    return _union_by_name(nodes_with_proofs, roots.where(level == 0))


def _propagate_proofs(
    batches: Iterable[pa.RecordBatch], bottom: int, shape: TreeShape
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's bottom nodes with their proofs. Expects reverse label order, with proofs only on tile roots."""
    queue: list[tuple] = []
    for batch in batches:
        bottom_proofs = []
        nodes = batch.select(["end", "level", "children", "proof"]).to_pydict()
        for end, level, children, existing_proof in zip(*nodes.values()):
            if existing_proof:
                subroot = existing_proof["subroot"]
                steps = [tuple(step.values()) for step in existing_proof["steps"]]
            else:
                *_, subroot, steps = heappop(queue)
            if level == bottom:
                bottom_proofs.append((subroot, steps))
                continue
            for child_index in range(len(children)):
                child_end, child_level = shape.child(end, level, child_index)
                step = "".join(children[:child_index]), "".join(
                    children[child_index + 1 :]
                )
                heappush(queue, (-child_end, -child_level, subroot, [step, *steps]))
        proof_index = batch.schema.get_field_index("proof")
        proofs = pa.array(bottom_proofs, batch.schema[proof_index].type)
        yield batch.filter(pc.equal(batch["level"], bottom)).set_column(
            proof_index, batch.schema[proof_index], proofs
        )


def _repartition_by_tile(nodes: DataFrame, bottom: int, shape: TreeShape) -> DataFrame:
    last_leaf = F.col("end") - 1
    tile_span = min(shape.arity ** (bottom + shape.tile_levels), 2**62)
    return nodes.repartition(
        get_shuffle_partitions(nodes), "tree", last_leaf - last_leaf % tile_span
    )


def _non_root_nodes(tier: DataFrame, level: int) -> DataFrame:
    return tier.where((F.col("level") == level) & (F.col("height") > level))


def _root_nodes(tiers: list[DataFrame]) -> DataFrame:
    return _union_by_name(*tiers).where(F.col("level") == F.col("height"))


def _proof_struct(steps: Column) -> Column:
    return F.struct(F.col("digest").alias("subroot"), steps.alias("steps")).alias(
        "proof"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
