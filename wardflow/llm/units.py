"""Cuts texts where tokenizers never join characters, so that a task encodes each distinct unit once.

A unit starts at a blank that follows a character other than white space. It mostly is one word with the blank before it.
"""

from __future__ import annotations

import re

WHITE = r"\t-\r\x1c-\x20\x85\xa0  -     　"
KNOWN_UNITS = 1_000_000
_UNIT = re.compile(rf" *[^ ]+(?:(?<=[{WHITE}]) +[^ ]*)*(?: +\Z)?| +\Z")


def units(text: str) -> list[str]:
    """The text's units; joined they give the text again."""
    return _UNIT.findall(text)


# Letters with a blank before them or not, then signs other than the apostrophe: two words to a byte-level tokenizer.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class ByteLevelEncoder:
    """Encodes units with a byte-level BPE tokenizer.

    For units of letters and signs it asks the tokenizer's model for each word, without the steps that cut and align longer texts. The ids are the same.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.tokenize, self.signs = tokenizer, tokenizer.model.tokenize, {"": []}
        # byte-level BPE spells printable Latin-1 bytes as themselves and numbers the others from U+0100 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.spelling = {b: 256 + n for n, b in enumerate(hidden)}

    def _word(self, word: str) -> list[int]:
        spelled = word.replace(" ", chr(self.spelling[32])) if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
        return [t.id for t in self.tokenize(spelled)]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Special tokens are not added."""
        parts = list(map(_PLAIN.fullmatch, texts))
        others = [e.ids for e in self.tokenizer.encode_batch_fast([t for t, p in zip(texts, parts, strict=True) if not p], add_special_tokens=False)]
        others.reverse()
        out = []
        for part in parts:
            if part:
                word, signs = part.groups()
                if signs not in self.signs:
                    self.signs[signs] = self._word(signs)
                out.append(self._word(word) + self.signs[signs])
            else:
                out.append(others.pop())
        return out
