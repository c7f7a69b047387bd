"""Chat formatting that can be read back exactly.

Template: a reply is ``<s>role\\ntext</s>`` and any other turn ``[INST]role\\ntext[/INST]``; a
conversation is its turns one after the other.  A turn is rendered, read back with the parser
and compared with its source; where they differ, its text is escaped, until they are identical.
Escaping puts one more backslash into everything that reads like a control string, so reading
takes one away and nothing is ever ambiguous.

Turns are rendered wherever they lie.  Only the digests of a conversation need its turns in
order; they are streamed through sorted partitions and never gathered.

Defined results: a null text or role counts as empty; turns with equal numbers come in the order
of role and text; repeated rows are turns of their own; other columns play no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import ship_package

REPLY = "assistant"
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\](.*?)\[/INST\]", re.S)
_ROLE = {"%": "%25", "\n": "%0A", "<": "%3C", "[": "%5B"}


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation; ValueError if it doesn't follow the template."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        role, mark, text = (found[1] if found[1] is not None else found[2]).partition("\n")
        if not mark:
            raise ValueError(f"a turn without role at character {at}")
        for plain, code in reversed(_ROLE.items()):
            role = role.replace(code, plain)
        turns.append((role, unescape(text)))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One formatted turn that ``parse`` reads back as exactly this role and text."""
    name = "".join(_ROLE.get(c, c) for c in role)
    opening, closing = ("<s>", "</s>") if role == REPLY else ("[INST]", "[/INST]")
    body = text
    while True:
        turn = f"{opening}{name}\n{body}{closing}"
        try:
            if parse(turn) == [(role, text)] and (body != text or not _CONTROL.search(text)):
                return turn
        except ValueError:
            pass
        body = escape(body)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``formatted`` and ``in_loss`` (is it learned?) of every turn."""
    ship_package(turns.sparkSession)
    rendered = F.pandas_udf(lambda roles, texts: pd.Series([render(r, t) for r, t in zip(roles, texts, strict=True)], dtype=object), "string")
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return known.select("conv_id", "turn", rendered("role", "text").alias("formatted"), (F.col("role") == REPLY).alias("in_loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from formatted conversations, per conversation.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed per turn; ``loss_chars`` and
    ``loss_sha256`` of all learned text; ``formatted_chars``.
    """
    ship_package(formatted.sparkSession)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, columns = None, None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        close = lambda: (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            done = []
            for key, text, in_loss in zip(batch["conv_id"], batch["formatted"], batch["in_loss"], strict=True):
                key = None if pd.isna(key) else key
                if state is None or key != conv:
                    if state is not None:
                        done.append(close())
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[4] += len(text)
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if in_loss:
                        state[2] += len(said)
                        state[3].update(said.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": object})
        if state is not None:
            yield pd.DataFrame([close()], columns=columns).astype({"conv_id": object})

    kind = formatted.schema["conv_id"].dataType.simpleString()
    lined = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "in_loss", "formatted")
    return lined.mapInPandas(digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
