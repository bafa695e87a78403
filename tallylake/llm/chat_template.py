"""A declarative chat template: role markers, loss masking and allowed role transitions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split_part,
    struct,
    substring,
    transform,
    when,
)

# Sink state, entered when a turn has no matching transition.
INVALID = "invalid"


@dataclass(frozen=True)
class Role:
    """The markers around a turn, and whether its text and its closing marker count towards the loss."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role markers and the state machine that validates turn order.

    ``transitions`` maps a state and a role to the next state. A valid conversation ends in an ``accepting`` state.

    An undefined role is rendered with the ``unknown`` markers, with its name and ``name_end`` after the opening
    marker. Text is escaped by doubling backslashes and inserting a backslash after the first character of each
    marker. Escaped text contains no markers, and removing the escape characters restores the original.
    """

    begin: str
    roles: Mapping[str, Role]
    unknown: Role
    name_end: str
    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def __post_init__(self):
        openings = [role.opening for role in (*self.roles.values(), self.unknown)]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own.")
        for first, second in product(self.markers, repeat=2):
            if len(first) < 2 or "\\" in first:
                raise ValueError(
                    f"A marker has two characters or more and no backslash, unlike {first!r}."
                )
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (first != second and first in second):
                raise ValueError(
                    f"The markers {first!r} and {second!r} can overlap, so a text could forge one."
                )
        used_states = {
            self.start,
            *self.accepting,
            *(dst for edges in self.transitions.values() for dst in edges.values()),
        }
        if INVALID in self.transitions or not used_states <= set(self.transitions):
            raise ValueError(
                f"Every state needs an entry in transitions, and none may be called {INVALID!r}."
            )

    @property
    def markers(self) -> list[str]:
        delimiters = [
            marker
            for role in (*self.roles.values(), self.unknown)
            for marker in (role.opening, role.closing)
        ]
        return sorted({self.begin, self.name_end, *delimiters})

    @property
    def states(self) -> list[str]:
        return [*self.transitions, INVALID]

    def next_state(self, state: Column, role: Column) -> Column:
        cases = [
            when((state == source) & (role == name), target)
            for source, targets in self.transitions.items()
            for name, target in targets.items()
        ]
        return coalesce(*cases, lit(INVALID))

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's opening marker, escaped text and closing marker as (kind, text, loss) structs."""

        def render(markers: Role, opening: Column) -> Column:
            return array(
                segment("opening", opening, False),
                segment("text", self.escape(text), markers.text_loss),
                segment("closing", lit(markers.closing), markers.closing_loss),
            )

        cases = [
            when(role == name, render(markers, lit(markers.opening)))
            for name, markers in self.roles.items()
        ]
        unknown_opening = concat(
            lit(self.unknown.opening), self.escape(role), lit(self.name_end)
        )
        return coalesce(*cases, render(self.unknown, unknown_opening))

    def escape(self, text: Column) -> Column:
        first_chars = "".join(sorted({re.escape(marker[0]) for marker in self.markers}))
        suffix_pattern = "|".join(
            f"(?<={re.escape(marker[0])}){re.escape(marker[1:])}"
            for marker in self.markers
        )
        return regexp_replace(
            text, rf"[\\{first_chars}](?=(?<=\\)|{suffix_pattern})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, exactly as they were before formatting."""
        all_roles = [*self.roles.values(), self.unknown]
        pattern = "(?s)" + "|".join(
            f"{re.escape(role.opening)}.*?{re.escape(role.closing)}"
            for role in all_roles
        )

        def get_body(turn: Column, markers: Role) -> Column:
            return substring(
                turn,
                len(markers.opening) + 1,
                length(turn) - len(markers.opening + markers.closing),
            )

        def parse_turn(turn: Column) -> Column:
            cases = [
                when(
                    turn.startswith(markers.opening),
                    _turn_struct(lit(name), self.unescape(get_body(turn, markers))),
                )
                for name, markers in self.roles.items()
            ]
            parts = (
                split_part(get_body(turn, self.unknown), lit(self.name_end), lit(part))
                for part in (1, 2)
            )
            return coalesce(*cases, _turn_struct(*map(self.unescape, parts)))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


def segment(kind: str, text: Column, loss: bool) -> Column:
    return struct(lit(kind).alias("kind"), text.alias("text"), lit(loss).alias("loss"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


# An optional system turn, then alternating user and assistant turns. A tool turn may follow an assistant turn.
INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", text_loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    unknown=Role("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    start="start",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
)
