"""Chat template: render turns of typed content parts as text, and parse that text back into turns.

    [SYS]be brief[/SYS][INST]what is this?<image>[/INST][REPLY]a cat</s>[ROLE]tool[/ROLE]done[/TURN]

In texts and roles, the first character of a control token is escaped as an entity, as is any ampersand that would
start such an entity. Every control token in the output therefore comes from the template, never from the input.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

# Control tokens: delimiters for standard roles, delimiters for custom roles, and attachment placeholders.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
CONTROL_TOKENS = (
    "<s>",
    *sum(ROLE_DELIMITERS.values(), ()),
    ROLE_START,
    ROLE_END,
    TURN_END,
    *PLACEHOLDERS.values(),
)

_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_ENTITY_TO_CHAR = {entity: char for char, entity in _CHAR_TO_ENTITY.items()}
_ESCAPE_PATTERN = re.compile(
    f"(?={'|'.join(map(re.escape, [*CONTROL_TOKENS, *_ENTITY_TO_CHAR]))})."
)
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_DELIMITER_PATTERN = re.compile(
    f"({'|'.join(re.escape(token) for token in CONTROL_TOKENS if token not in PLACEHOLDERS.values())})"
)


def escape(text: str) -> str:
    """Escape the text so that it contains no control tokens."""
    return _ESCAPE_PATTERN.sub(lambda match: _CHAR_TO_ENTITY[match[0]], text)


def unescape(text: str) -> str:
    """Restore text that was escaped by :func:`escape`."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


@dataclass(frozen=True)
class TokenCosts:
    """Settings for how many tokens an attachment placeholder expands to, with defaults for unknown sizes."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1024
    usual_pixels: int = 672
    usual_seconds: float = 30.0


class TurnWriter:
    """Visits the parts of each turn in order, accumulating formatted text, loss spans and attachments."""

    def __init__(self, costs: TokenCosts):
        self.costs = costs
        self.pieces, self.length, self.turns = [], 0, 0
        self.loss_spans, self.attachments = [], []
        self._turn, self._learnt = None, False

    def write_turn(
        self, turn: int | None, role: str | None, parts: Iterable[dict | None] | None
    ) -> None:
        """Append a turn. Null roles and texts count as empty, unknown part types as text; null parts are skipped."""
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE_START + escape(role or "") + ROLE_END,
            TURN_END,
        )
        self._turn, self._learnt = turn, role == "assistant"
        self._append(opening)
        for is_attachment, group in groupby(
            filter(None, parts or ()), lambda part: part.get("type") in PLACEHOLDERS
        ):
            if is_attachment:
                for part in group:
                    getattr(self, f"visit_{part['type']}")(part)
            else:
                # Escape adjacent text parts together so a control token cannot be injected by splitting it across them.
                self.visit_text("".join(part.get("text") or "" for part in group))
        self._append(closing)
        self.turns += 1

    def visit_text(self, text: str) -> None:
        """Append escaped text, recording a loss span for assistant turns only."""
        start = self._append(escape(text))
        if self._learnt and text:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: dict) -> None:
        """Append an image placeholder that costs one token per patch."""
        dimensions = (
            _get_size_or_default(part, field, self.costs.usual_pixels)
            for field in ("width", "height")
        )
        patch_cols, patch_rows = (
            ceil(pixels / self.costs.patch_pixels) for pixels in dimensions
        )
        self._attach(part, patch_cols * patch_rows)

    def visit_audio(self, part: dict) -> None:
        """Append an audio placeholder whose token cost is based on duration."""
        self._attach(
            part,
            ceil(
                _get_size_or_default(part, "seconds", self.costs.usual_seconds)
                * self.costs.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        """Append a document placeholder whose token cost is based on page count."""
        self._attach(
            part, _get_size_or_default(part, "pages", 1) * self.costs.tokens_per_page
        )

    def _attach(self, part: dict, num_tokens: int) -> None:
        start = self._append(PLACEHOLDERS[part["type"]])
        reference = {"turn": self._turn, "type": part["type"], "uri": part.get("uri")}
        self.attachments.append(reference | {"start": start, "tokens": num_tokens})

    def _append(self, text: str) -> int:
        self.pieces.append(text)
        self.length += len(text)
        return self.length - len(text)


def _get_size_or_default(part: dict, field: str, default: float) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < 2**31 else default


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Attachments appear as their placeholders."""
    role_by_delimiter = {
        opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
    }
    pieces = _DELIMITER_PATTERN.split(formatted_text)
    for i in range(1, len(pieces), 2):
        if pieces[i] in role_by_delimiter or pieces[i] == ROLE_END:
            yield role_by_delimiter.get(pieces[i]) or unescape(pieces[i - 1]), unescape(
                pieces[i + 1]
            )
