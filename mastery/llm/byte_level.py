"""Token ids of single words from a byte-level tokenizer."""

from __future__ import annotations

import re

from tokenizers import Tokenizer

# Latin letters make one word for the tokenizer; its model can then be asked directly, which is several times faster.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")
AT_ONCE = 4096


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class SpacedWords:
    """Ids of pieces of text as they are after a space, which belongs to their first token."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.marks = {m: self.whole([m])[0] for m in ".,;:!?"} | {"": []}

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts as they stand."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for at in range(0, len(pieces), AT_ONCE):
            part = pieces[at : at + AT_ONCE]
            plain = [PLAIN.fullmatch(p) for p in part]
            others = iter(self.whole([" " + p for p, m in zip(part, plain, strict=True) if not m]))
            for m in plain:
                if m:
                    word = m[1] if m[1].isascii() else "".join(map(self.letters.__getitem__, m[1].encode()))
                    out.append([t.id for t in self.model.tokenize(self.letters[0x20] + word)] + self.marks[m[2]])
                else:
                    out.append(next(others))
        return out
