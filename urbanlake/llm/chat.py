"""Chat formatting with a loss mask aligned to character offsets."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any control string: one backslash more between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def _chat_tokenizer(spec: str):
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.add_special_tokens([START, BODY, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def masked_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Index ranges of the tokens that share characters with each span; both sorted."""
    begins, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    first = np.searchsorted(offsets[:, 1], begins, side="right")
    last = np.searchsorted(offsets[:, 0], ends, side="left")
    return np.column_stack([first, np.maximum(first, last)])


def format_conversations(conversations: DataFrame, tokenizer_path: str, loss_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its formatted text, token ids and what the loss covers.

    ``conversations`` has a row for each turn (``conv_id``, ``turn``, ``role``, ``text``). Turns
    are ordered by number, then role and text; null numbers come first, null roles and texts are
    empty, repeated rows are turns of their own. The whole conversation is encoded once with the
    byte-level tokeniser at ``tokenizer_path``, to which the markers are added, so no token
    reaches over a turn's border. ``loss_tokens`` holds the token range, ``loss_chars`` the
    character range of each turn of ``loss_role``. A conversation is one training example and is
    formatted in one piece.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = conversations.sparkSession.sparkContext.broadcast(f.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def start():
        tokenizer = _chat_tokenizer(spec.value)

        def one(turns):
            turns = [(t["role"], t["text"]) for t in turns]
            formatted, spans = render(turns)
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
            learnt = [s for s, (role, text) in zip(spans, turns) if role == loss_role and text]
            tokens = masked_tokens(offsets, learnt)
            chars = [[int(offsets[a, 0]), int(offsets[b - 1, 1])] for a, b in tokens]
            return formatted, encoded.ids, tokens.tolist(), chars

        def work(ids, conversations):
            for a in range(0, len(ids), 100):
                rows = [one(c) for c in conversations[a : a + 100]]
                yield {"conv_id": ids[a : a + 100], **dict(zip(("formatted", "ids", "loss_tokens", "loss_chars"), zip(*rows)))}

        return work

    return map_columns(whole, "conv_id long, formatted string, ids array<int>, loss_tokens array<array<int>>, loss_chars array<array<int>>", start)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` is over role, line end, text, line end of each turn; ``loss_sha256`` over
    the unescaped text under the loss mask.
    """

    def start():
        def one(text, spans):
            turns = read_turns(text)
            learnt = "".join(unescape(text[a:b]) for a, b in spans)
            told = "".join(f"{role}\n{body}\n" for role, body in turns)
            return len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)

        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return lambda ids, texts, spans: {"conv_id": ids, **dict(zip(names, zip(*map(one, texts, spans))))}

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_columns(formatted.select("conv_id", "formatted", "loss_chars"), schema, start)
