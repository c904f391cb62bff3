"""Chat template for conversation turns, with escaping to prevent control token injection."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn is formatted as ``open_turn``, its role, ``open_text``, its text and ``close_turn``.

    Any marker or ``reserved`` string in a role or text is escaped by inserting a backslash after
    its first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``.
    All other text is unchanged.
    """

    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        control_tokens = self.markers + self.reserved
        first_chars = {token[:1] for token in control_tokens} | {"\\"}
        if any(
            len(t) < 2 or t[0] == "\\" or first_chars & set(t[1:])
            for t in control_tokens
        ):
            raise ValueError(
                "A control string needs two characters or more and no backslash, and a character "
                "that begins one may not occur later in any."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open_turn, self.open_text, self.close_turn

    def _after_initial(self, escape_pattern: str) -> str:
        return "|".join(
            rf"{re.escape(token[0])}{escape_pattern}(?=\\*{re.escape(token[1:])})"
            for token in self.markers + self.reserved
        )

    def escape(self, text: str) -> str:
        return re.sub(self._after_initial(""), lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._after_initial(r"\\"), lambda match: match[0][0], text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        matches = re.findall(turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]
