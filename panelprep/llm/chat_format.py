"""Chat turns as token sequences with a loss mask.

Every role and text is encoded by itself, and reserved ids are spliced in between:
START role SEPARATOR text END. Text can never produce a reserved id. Control
strings inside texts are escaped as well, so that the sequence stays unambiguous
when it is printed. Where the assistant's texts lie follows from prefix sums over
the segments' lengths.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprep.llm.bpe import codec, ranks_file

# Reserved ids follow the vocabulary of 50,256 ranks; 50256 is its end-of-text id.
START, SEPARATOR, END = 50257, 50258, 50259
CONTROL = {START: "<|im_start|>", SEPARATOR: "<|im_sep|>", END: "<|im_end|>"}
TURNS = "array<struct<role:string,text:string>>"

_opening = re.compile(r"<(\\*)\|")
_escaped = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Puts a backslash into every ``<|``; longer runs of them grow by one."""
    return _opening.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"<\1|", text)


def _packed(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


def format_chats(turns: DataFrame, ranks_path: str | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``token_ids`` (packed, four bytes an
    id) and ``loss_spans``, the ranges of tokens under the loss mask.

    Turns stand by turn, role and text, so ties and repeated rows have a fixed
    order; all are kept. Null roles and texts are empty. Null conversation ids
    form one conversation. Turns are encoded before they are brought together, so
    a conversation's texts needn't be encoded in one task."""
    path = ranks_file(ranks_path)

    @F.pandas_udf("binary")
    def head(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: _packed(START) + codec(path).encode(escape(r)) + _packed(SEPARATOR))

    @F.pandas_udf("binary")
    def body(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: codec(path).encode(escape(t)))

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ("turn", "role", "text")
    rows = rows.withColumns({"_head": head("role"), "_body": body("text")})
    n_head, n_body = F.octet_length("_head") / 4, F.octet_length("_body") / 4
    by_conv = Window.partitionBy("conv_id").orderBy(*order)
    rows = (rows
            .withColumn("_at", F.row_number().over(by_conv))
            .withColumn("_end", F.sum(n_head + n_body + 1).over(by_conv.rowsBetween(Window.unboundedPreceding, 0)).cast("long") - 1)
            .withColumn("_span", F.when(F.col("role") == trained_role, F.struct((F.col("_end") - n_body).cast("long").alias("start"), F.col("_end").alias("end")))))
    parts = F.sort_array(F.collect_list(F.struct("_at", F.concat("_head", "_body", F.lit(_packed(END))).alias("ids"))))
    return rows.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids)).alias("token_ids"),
        F.sort_array(F.collect_list("_span")).alias("loss_spans"),
    )


def read_chats(chats: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Formatted conversations with what their tokens say: ``turns`` (role and
    text, unescaped), ``loss_text`` (all text under the mask) and ``formatted``
    (the sequence as it prints, control strings included)."""
    path = ranks_file(ranks_path)

    def texts(ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text between each START and END."""
        decode = lambda part: unescape(codec(path).decode(part.tobytes()))
        starts, middles, ends = (np.flatnonzero(ids == mark) for mark in (START, SEPARATOR, END))
        return [(decode(ids[a + 1:b]), decode(ids[b + 1:c])) for a, b, c in zip(starts, middles, ends)]

    def printed(ids: np.ndarray) -> str:
        marks = np.flatnonzero(ids >= START)
        borders = [-1, *marks.tolist(), len(ids)]
        plain = [codec(path).decode(ids[a + 1:b].tobytes()) for a, b in zip(borders, borders[1:])]
        return plain[0] + "".join(CONTROL[int(ids[m])] + p for m, p in zip(marks, plain[1:]))

    @F.pandas_udf(f"turns {TURNS}, loss_text string, formatted string")
    def read(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for p, masked in zip(packed, spans):
            ids = np.frombuffer(p, "<u4")
            loss = "".join(unescape(codec(path).decode(ids[s["start"]:s["end"]].tobytes())) for s in masked)
            out.append(([{"role": r, "text": t} for r, t in texts(ids)], loss, printed(ids)))
        return pd.DataFrame(out, columns=["turns", "loss_text", "formatted"])

    return chats.withColumn("_read", read("token_ids", "loss_spans")).select("*", "_read.*").drop("_read")


def chat_digests(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Formats conversations, reads them back, and returns for each one the
    digests and lengths of its turns and of the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_chats(format_chats(turns, ranks_path), ranks_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
