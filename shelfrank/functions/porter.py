"""Porter stemmer for lowercase words, based on M. F. Porter, "An algorithm for suffix stripping" (1980)."""

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_ALL_SUFFIXES = (
    *PLURAL_SUFFIXES,
    "ed",
    "ing",
    "y",
    *DOUBLE_SUFFIXES,
    *DERIVATIONAL_SUFFIXES,
    *RESIDUAL_SUFFIXES,
    "e",
    "ll",
)


def stem(word: str) -> str:
    """Return the word's stem. Words of one or two characters are unchanged; digits and '_' count as consonants."""
    if len(word) <= 2 or not word.endswith(_ALL_SUFFIXES):
        return word
    word = _strip_participle(_replace_suffix(word, PLURAL_SUFFIXES, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, DERIVATIONAL_SUFFIXES, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, RESIDUAL_SUFFIXES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to 'v' (vowel) or 'c' (consonant); 'y' is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Return whether the word is a single closed syllable, like 'hop' or 'fil', whose final 'e' is kept or restored."""
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the remaining stem has a Porter measure of at least ``min_measure``."""
    if not word.endswith(tuple(replacements)):
        return word
    suffix = max(filter(word.endswith, replacements), key=len)
    base = word.removesuffix(suffix)
    return base + replacements[suffix] if _measure(base) >= min_measure else word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(base[-1] * 2) and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base
