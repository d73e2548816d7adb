"""The printable stand-ins that byte-level tokenizer vocabularies use for bytes."""

from __future__ import annotations

# Bytes that stand for themselves; the others take the code points from 256 on, in order.
_KEPT = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MOVED = [b for b in range(256) if b not in set(_KEPT)]

BYTE_TO_CHAR = {b: chr(b) for b in _KEPT} | {b: chr(256 + i) for i, b in enumerate(_MOVED)}
CHAR_TO_BYTE = {c: b for b, c in BYTE_TO_CHAR.items()}


def to_chars(data: bytes) -> str:
    """Bytes in the vocabulary's spelling."""
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


def to_bytes(symbol: str) -> bytes:
    """The bytes that a vocabulary entry spells."""
    return bytes(map(CHAR_TO_BYTE.__getitem__, symbol))
