"""Split text into normalized, letters-only sentences. NumPy does this several times faster than regular expressions."""

import unicodedata

import numpy as np

_LETTER, _MARK, _SPACE, _BREAK, _STOP, _OTHER = range(6)


def _kind(code: int) -> int:
    for characters, char_class in (
        (" ", _SPACE),
        ("\t\n\v\f\r", _BREAK),
        (".!?", _STOP),
    ):
        if chr(code) in characters:
            return char_class
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(chr(code))[0], _OTHER)


_CHAR_CLASS_TABLE = np.array(list(map(_kind, range(0x800))), np.uint8)


def sentences_of(text: str) -> list[str]:
    """Split a text into sentences of lowercase letters and spaces. "I.d.i.o.t", "id*iot" and "i d i o t" become "idiot".

    A sentence ends at a tab, a line break, or terminal punctuation followed by a space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).copy()
    char_classes = _classify_code_points(codes)
    is_letter = char_classes == _LETTER
    keep_mask = char_classes <= _BREAK
    terminators = np.flatnonzero(char_classes == _STOP)

    # Rejoin spaced-out words by dropping the one or two separator characters between isolated letters.
    isolated = np.flatnonzero(is_letter[1:-1] & ~(is_letter[:-2] | is_letter[2:])) + 1
    is_spaced_out = (np.diff(isolated) <= 3) & (codes[isolated[:-1] + 1] != ord("\n"))
    keep_mask[isolated[:-1][is_spaced_out] + 1] = keep_mask[
        isolated[1:][is_spaced_out] - 1
    ] = False

    codes[char_classes == _BREAK] = codes[
        terminators[char_classes[terminators + 1] == _SPACE] + 1
    ] = ord("\n")
    lines = codes[keep_mask][1:-1].tobytes().decode("utf-32-le").split("\n")
    return list(filter(None, map(str.lstrip, lines)))


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    char_classes = _CHAR_CLASS_TABLE.take(codes, mode="clip")
    if len(out_of_range := np.flatnonzero(codes >= len(_CHAR_CLASS_TABLE))):
        unique_codes, inverse = np.unique(codes[out_of_range], return_inverse=True)
        char_classes[out_of_range] = np.array(list(map(_kind, unique_codes.tolist())))[
            inverse
        ]
    return char_classes
