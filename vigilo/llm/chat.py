"""Chat turns as token ids with a loss mask.

Role and text of a turn are encoded separately and put between reserved ids
that no text can produce, so a text cannot forge the end of its turn.  Texts are
also escaped: where one holds ``<|``, a backslash goes between the two
characters (one more where some are there already), so the rendered string has
control strings only where the template put them, and every text can be had back.

One row is one turn.  Where its ids lie in the conversation follows from running
sums over the turns, so a conversation of any length never has to fit one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.bpe import encoder, load_ranks, rank_path, token_bytes

# Reserved strings of the template; their ids follow the vocabulary in this order.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LOSS_ROLES = ("assistant",)

_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def _format(ranks, loss_roles: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_ordinary
        start, sep, end = (len(token_bytes(ranks.value)[1]) - 1 + i for i in range(3))
        frame = sum(map(len, CONTROL))
        for batch in batches:
            ids, masks, chars = [], [], []
            for role, text in zip(batch.column("_role").to_pylist(), batch.column("_text").to_pylist()):
                role, text = escape(role or ""), escape(text or "")
                parts = [[start], encode(role), [sep], encode(text), [end]]
                edge = np.cumsum([0, *map(len, parts)])
                at = np.arange(edge[-1])
                masks.append((at >= edge[3]) & (at < edge[4]) & (unescape(role) in loss_roles))
                ids.append([i for part in parts for i in part])
                chars.append(frame + len(role) + len(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())), pa.array(chars, pa.int64())],
                names=["conv_id", "turn", "ids", "loss_mask", "n_chars"],
            )

    return run


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", *, ranks: str | None = None, loss_roles: tuple[str, ...] = LOSS_ROLES) -> DataFrame:
    """``(conv_id, turn, ids, loss_mask, n_chars)`` for every turn.

    ``loss_mask`` marks the ids of the text in turns of ``loss_roles``;
    ``n_chars`` is the length of the rendered turn.  Null roles and texts are
    empty.  Both id columns are long.  Repeated rows stay repeated.
    """
    shared = turns.sparkSession.sparkContext.broadcast(load_ranks(ranks or rank_path()))
    own = turns.select(F.col(conv_col).cast("long").alias("_conv"), F.col(turn_col).cast("long").alias("_turn"), F.col(role_col).alias("_role"), F.col(text_col).alias("_text"))
    return own.mapInArrow(_format(shared, loss_roles), "conv_id long, turn long, ids array<int>, loss_mask array<boolean>, n_chars long")


def place_turns(formatted: DataFrame) -> DataFrame:
    """Add ``first_id``, the position of a turn's first id in its conversation."""
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    sizes = formatted.withColumn("_n", F.size("ids"))
    return sizes.withColumn("first_id", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def _read(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts = token_bytes(ranks.value)
        data, n = values.tobytes(), len(starts) - 1
        text = lambda ids: unescape(b"".join(data[starts[i] : starts[i + 1]] for i in ids).decode("utf-8"))
        for batch in batches:
            roles, texts, loss = [], [], []
            for ids, mask in zip(batch.column("ids").to_pylist(), batch.column("loss_mask").to_pylist()):
                sep = ids.index(n + 1)
                roles.append(text(ids[1:sep]))
                texts.append(text(ids[sep + 1 : -1]))
                loss.append(text([i for i, m in zip(ids, mask) if m]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("n_chars"), *[pa.array(x, pa.string()) for x in (roles, texts, loss)]],
                names=["conv_id", "turn", "n_chars", "role", "text", "loss_text"],
            )

    return run


def read_turns(formatted: DataFrame, *, ranks: str | None = None) -> DataFrame:
    """Roles, texts and the text under the loss mask, read back from formatted turns."""
    shared = formatted.sparkSession.sparkContext.broadcast(load_ranks(ranks or rank_path()))
    own = formatted.select("conv_id", "turn", "n_chars", "ids", "loss_mask")
    return own.mapInArrow(_read(shared), "conv_id long, turn long, n_chars long, role string, text string, loss_text string")
