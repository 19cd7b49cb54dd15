"""Column expressions that render conversations with a chat template and parse them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][OUT]Hi.</s>[ROLE]tool[SAYS]42[/ROLE]

Control tokens in message text are escaped by inserting a backslash after the first character, in
addition to any already there: ``</s>`` becomes ``<\\/s>``. Nothing else changes, so code and markup
stay readable, and message text cannot inject a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Control tokens: beginning of sequence, then the opening and closing markers for each role.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[OUT]", "</s>"),
}
# For any other role, the role name goes between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values(), strict=True)
_CONTROL_TOKENS = (BOS_TOKEN, *_OPENERS, *_CLOSERS, *CUSTOM_ROLE_MARKERS)
_CONTROL_PREFIX_PATTERN = (
    f"({_regex_alternation(sorted({token[0] for token in _CONTROL_TOKENS}))})"
)
_CONTROL_SUFFIX_PATTERN = (
    rf"(\\*+(?:{_regex_alternation(token[1:] for token in _CONTROL_TOKENS)}))"
)
# Matches a turn's prefix. Group 1 is a built-in role's opening marker; group 2 a custom role name.
_TURN_START_PATTERN = (
    f"(?s)^(?:{re.escape(BOS_TOKEN)})?"
    f"(?:({_regex_alternation(_OPENERS)})|{re.escape(CUSTOM_ROLE_MARKERS[0])}(.*?){re.escape(CUSTOM_ROLE_MARKERS[1])})"
)


def escape(text: Column) -> Column:
    return regexp_replace(
        text, _CONTROL_PREFIX_PATTERN + _CONTROL_SUFFIX_PATTERN, r"$1\\$2"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, rf"{_CONTROL_PREFIX_PATTERN}\\{_CONTROL_SUFFIX_PATTERN}", "$1$2"
    )


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn with its role markers. Neither argument may be null."""
    custom_opener = concat(
        lit(CUSTOM_ROLE_MARKERS[0]), escape(role), lit(CUSTOM_ROLE_MARKERS[1])
    )
    opener = coalesce(_lookup(ROLE_MARKERS, _OPENERS, role), custom_opener)
    closer = coalesce(
        _lookup(ROLE_MARKERS, _CLOSERS, role), lit(CUSTOM_ROLE_MARKERS[2])
    )
    return concat(opener, escape(text), closer)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        opener, custom_role = (
            regexp_extract(turn, _TURN_START_PATTERN, group) for group in (1, 2)
        )
        role = coalesce(_lookup(_OPENERS, ROLE_MARKERS, opener), unescape(custom_role))
        text = unescape(regexp_replace(turn, _TURN_START_PATTERN, ""))
        return struct(role.alias("role"), text.alias("text"))

    segments = split(formatted, _regex_alternation([*_CLOSERS, CUSTOM_ROLE_MARKERS[2]]))
    return transform(
        F.filter(segments, lambda turn: turn.rlike(_TURN_START_PATTERN)), parse_turn
    )


def _lookup(keys, values, key: Column) -> Column:
    return map_from_arrays(lit(list(keys)), lit(list(values)))[key]
