"""The prefix trie of a set of conversations: which turns they share, and what sharing them saves.

The trie is found by peeling.  Starting from its last turn, a conversation is
merged with the others that end in the same node; the last turn is stripped,
and what is left is merged with the conversations that reach the shorter
prefix.  One pass discovers every node and adds up what lies under it.

To do this in many tasks, conversations are sorted by their turns, so those
that share a prefix lie side by side.  Each task peels its own range, however
many conversations begin alike.  Only the nodes on the first and the last path
of a range can go on in a neighbouring one.  These few paths, two a range, are
put aside with what was counted so far, and peeled once more together.
"""

from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

#: A turn's code: the digest of its role and text, and the bytes of its text.
_DIGEST, _CODE = 16, 24
#: Consecutive conversation ids whose list is one string.
IDS_TOGETHER = 4096
#: More than any id: the smallest member of a node that has none yet.
_NOBODY = 2**63 - 1
_COLUMNS = ["node", "parent", "depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "path", "open"]
_SCHEMA = (
    "node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, "
    "saved_tokens long, path binary, open array<array<long>>"
)
ROOT = b"\0" * _DIGEST


def gather_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with ``key`` and its ``turns``, from a table with a row per turn.

    Turns are ordered by number (null first), role and text; a null role or text is empty.
    """
    said = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text")))
    listed = F.array_sort(F.collect_list(F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), *said)))
    return rows.groupBy(key).agg(F.transform(listed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_codes(turns: str) -> Column:
    """The codes of a conversation's turns, one after the other, as one binary value."""

    def code(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        size = F.octet_length(text).cast("long")
        digest = F.md5(F.concat_ws(":", F.octet_length(role), role, text))
        return F.concat(digest, F.lpad(F.hex(size), 16, "0"))

    return F.unhex(F.array_join(F.transform(turns, code), ""))


def _shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns both paths begin."""
    n, most = 0, min(len(a), len(b)) // _CODE
    while n < most and a[n * _CODE : (n + 1) * _CODE] == b[n * _CODE : (n + 1) * _CODE]:
        n += 1
    return n


def _text_bytes(path: bytes, depth: int) -> int:
    """Bytes of the text of a path's turn number ``depth``; the root has none."""
    return int.from_bytes(path[depth * _CODE - _CODE + _DIGEST : depth * _CODE], "big") if depth else 0


def _next_key(key: bytes, path: bytes, depth: int) -> bytes:
    """The name of a path's node at ``depth``, from that of its parent."""
    return md5(key + path[depth * _CODE - _CODE : depth * _CODE]).digest() if depth else ROOT


def _add(counts: list[int], n: int, least: int, children: int, leaves: int, saved: int) -> None:
    counts[0] += n
    counts[1] = min(counts[1], least)
    counts[2] += children
    counts[3] += leaves
    counts[4] += saved


def _peel(rows: DataFrame, whole: bool) -> DataFrame:
    """Peels sorted paths task by task; ``open`` has what was counted so far for a path's nodes, the deepest last.

    Nodes that a neighbouring task may hold too come back as such rows, unless
    one task has the ``whole`` table.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, keys, counts = b"", [], []  # the latest conversation, and its nodes from the root on
        first, known, aside = None, -1, []  # nodes down to depth ``known`` lie on the first path too
        done: list[tuple] = []

        def strip(depth: int) -> None:
            while len(counts) > depth + 1:
                at, key, own = len(counts) - 1, keys.pop(), counts.pop()
                if at <= known:
                    aside.append(own)
                    continue
                n, least, children, leaves, saved = own
                leaves, saved = leaves or 1, saved + (n - 1) * _text_bytes(path, at)
                done.append((key, keys[-1] if at else None, at, n, least, children, leaves, saved, None, None))
                if at:
                    _add(counts[-1], n, least, 1, leaves, saved)

        for batch in batches:
            for new, counted in zip(batch["path"], batch["open"], strict=True):
                new = bytes(new)
                shared = -1 if first is None else _shared_turns(path, new)
                strip(shared)
                for depth in range(shared + 1, len(new) // _CODE + 1):
                    keys.append(_next_key(keys[-1] if depth else ROOT, new, depth))
                    counts.append([0, _NOBODY, 0, 0, 0])
                if first is None:
                    first, known = new, -1 if whole else len(new) // _CODE
                path, known = new, min(known, len(new) // _CODE if shared < 0 else shared)
                for own, more in zip(reversed(counts), reversed(counted), strict=False):
                    _add(own, *map(int, more))
            yield pd.DataFrame(done, columns=_COLUMNS)
            done.clear()
        if first is None:
            return
        if whole:
            strip(-1)
        else:
            done.append((*[None] * 8, path, counts))
            if aside:
                done.append((*[None] * 8, first, aside[::-1]))
        yield pd.DataFrame(done, columns=_COLUMNS)

    return rows.select("path", "open").mapInPandas(run, _SCHEMA)


def ended_here(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per ``path``: of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined in stretches of ``IDS_TOGETHER`` numbers first, so that no
    task holds the ids of a conversation that was copied very often.
    """
    stretch = F.floor(F.col("conv_id") / IDS_TOGETHER)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("path", stretch.alias("stretch")).agg(joined.alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest, digest, node = None, None, None
        for batch in batches:
            out = []
            for path, ids in zip(batch["path"], batch["ids"], strict=True):
                path = bytes(path)
                if path == latest:
                    digest.update(b"," + ids.encode())
                else:
                    if latest is not None:
                        out.append((node, digest.hexdigest()))
                    latest, digest, node = path, sha256(ids.encode()), node_of(path)
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if latest is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ordered = pieces.repartition("path").sortWithinPartitions("path", "stretch")
    return ordered.select("path", "ids").mapInPandas(run, "node binary, ends_sha256 string")


def node_of(path: bytes) -> bytes:
    """The name of the node at the end of a path."""
    key = ROOT
    for depth in range(1, len(path) // _CODE + 1):
        key = _next_key(key, path, depth)
    return key


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """A row per distinct sequence of first turns, from the empty one (the root) on.

    ``conversations`` has an integer ``key`` and ``turns``, an array of structs
    with ``role`` and ``text``.  Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members: conversations that
    begin so), ``n_children``, ``n_leaves`` (childless nodes under it, itself
    included), ``saved_tokens`` (bytes that storing each shared turn once saves,
    under it and by itself) and ``ends_sha256`` (a digest of the members without
    further turns).

    A null role or text is empty, and a null list has no turns.  Rows with a
    null key take no part; repeated rows are members of their own.  An empty
    table has no nodes, not even a root.  Other columns are ignored.
    """
    own = conversations.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), turn_codes(turns).alias("path"))
    ends = stored(own.withColumn("path", F.coalesce("path", F.lit(b""))), "conversation-paths")
    zero = F.lit(0).cast("long")
    merged = ends.groupBy("path").agg(F.array(F.array(F.count("*"), F.min("conv_id"), zero, zero, zero)).alias("open"))
    merged = stored(merged, "distinct-conversations")
    peeled = stored(_peel(merged.repartitionByRange("path").sortWithinPartitions("path"), False), "peeled-ranges")
    edges = peeled.filter("node is null").select("path", "open").coalesce(1).sortWithinPartitions("path")
    nodes = stored(peeled.filter("node is not null").union(_peel(edges, True)).drop("path", "open"), "trie-nodes")
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(sha256(b"").hexdigest())
    return (
        nodes.join(parents, "parent", "left")
        .join(ended_here(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", none).alias("ends_sha256"),
        )
    )
