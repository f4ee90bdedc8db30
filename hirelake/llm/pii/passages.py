"""Synthetic passages with labelled PII spans, used to train the standard tagger.

Passages also contain hard negatives, such as order numbers and product names. A person or number
is often introduced once and then mentioned again without a context cue, which teaches the CRF to
propagate labels along its skip edges.
"""

import string

from hirelake.llm.examples import RandomTextGenerator
from hirelake.llm.pii.patterns import luhn_remainder
from hirelake.llm.pii.tokens import CUES

# Placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit and * any letter or digit.
_PII_FORMATS = {
    "phone": "###-###-####|(###) ###-####|###-####|0## ### ####|0# ## ## ## ##|0###/######|"
    "0#########|### ### ###|###.###.####",
    "card": "#### #### #### ####|####-####-####-####|################",
    "account": f"########|#########|##########|{'#' * 12}|^########|########^|###-####-#######-#",
    "secret": f"{'~' * 32}|{'~' * 40}|{'*' * 23}#|{'*' * 39}#|{'*' * 13}#|*******#",
    "impersonal": f"#.#|#.##.#|#|######|##########|###-#-##-######-#|^^-#####|{'~' * 40}|~~~~~~#|"
    f"{'#' * 16}|#.#.####.###",
}
_DISTINCTIVE_PII_FORMATS = {
    "phone": "(###) ###-####|###-###-####",
    "account": f"^^{'#' * 20}|^^##^^^^{'#' * 14}|###-##-####",
    "secret": f"AKIA{'^' * 16}|AKIA{'^#^^' * 4}|ghp_{'*' * 36}|sk-{'*' * 32}|xoxb-{'*' * 24}",
    "ip": "1##.##.#.1#|##.1##.1##.##|1#.#.#.#",
}
_NON_PII_NUMBER_FORMATS = (
    "#|##|###|####|19##|20##|#.#|##.##|#,###|##,###,###|# ###|##%|$###|####-##-##|##/##/####|"
    f"##:##|19##-20##|##-##|^#|^^###|#th|#######|{'#' * 12}|{'#' * 16}|3##.###.#.###|#.#.#"
)
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# (prefix, value, PII kind or None if the value is not PII, suffix)
_Mention = tuple[str, str, str | None, str]


def generate_passage(seed: int) -> dict:
    """Generate one passage and return its ``text`` and PII ``spans``."""
    generator = _PassageGenerator(seed)
    parts: list[_Mention] = [("", word, None, "") for word in generator.background()]
    for _ in range(generator.choice([0, 1, 2, 3])):
        for mention in generator.mentions():
            parts.insert(generator.randint(0, len(parts)), mention)

    text, spans = "", []
    for prefix, value, kind, suffix in parts:
        start = len(text) + len(prefix)
        if kind:
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        text += prefix + value + suffix
        text += "\n" if generator.chance(0.2 if text.endswith(".") else 0.03) else " "
    return {"text": text, "spans": spans}


class _PassageGenerator(RandomTextGenerator):
    def background(self) -> list[str]:
        """Generate filler words, occasionally in upper or title case or with a repeated word."""
        words = self.sentences(2, 6).split()
        if self.chance(0.85):
            return words
        apply_case = self.choice([str.upper, str.capitalize])
        suffix = self.choice(["", "", "!", ",", " |"])
        repeats = [words[0]] * self.choice([0, 5, 30])
        return [apply_case(word) + suffix for word in words[:15] + repeats]

    def mentions(self) -> list[_Mention]:
        """Generate all mentions of one person, number or other entity."""
        factories = (
            self._person,
            self._cued,
            self._telling,
            self._thing,
            self._number,
            self._idle_cue,
        )
        return self.choices(factories, weights=[5, 6, 3, 3, 5, 3])[0]()

    def _person(self) -> list[_Mention]:
        first, last = self._proper(), self._proper()
        full_name = self.choice(
            [f"{first} {last}"] * 4 + [last, f"{first} {self._proper()} {last}"]
        )
        prefix = self.choice(
            [
                self._cue("title").capitalize() + self.choice([". ", " "]),
                self._cue("greeting").capitalize()
                + self.choice([" ", " ", ", ", ",\n"]),
                self._introduction("name"),
            ]
        )
        repeats = self.choices(
            [last, last, last, full_name, last.upper()], k=self.choice([0, 1, 2, 5])
        )
        return [(prefix, full_name, "name", self._tail()), *self._bare(repeats, "name")]

    def _thing(self) -> list[_Mention]:
        words = [self._proper() for _ in range(self.choice([1, 1, 2, 2, 3]))]
        prefix = self.choice(["", "", self._fill("^^^ ")])
        suffix = self.choice(
            [self._tail(), self._tail(), f" {self._cue('impersonal').title()}"]
        )
        variants = [words[-1], words[-1], words[-1], " ".join(words), words[-1].upper()]
        repeats = self.choices(variants, k=self.choice([0, 1, 2, 5, 12]))
        return [(prefix, " ".join(words), None, suffix), *self._bare(repeats, None)]

    def _cued(self) -> list[_Mention]:
        cue_kind = self.choice(list(_PII_FORMATS))
        kind = None if cue_kind == "impersonal" else cue_kind
        prefix = self._introduction(cue_kind)
        value = self._fill(_PII_FORMATS[cue_kind])
        suffix = self._tail()
        if kind == "secret" and self.chance(0.5):
            suffix = self.choice(['"', "'", ""])
            name = self.choice(["", f"{self.word()}_"]) + self._cue(kind)
            prefix = (
                self.choice([name, name.upper()])
                + self.choice(["=", " = ", ": "])
                + suffix
            )
        variants = [value, value.replace("-", ""), value.replace("-", ".")]
        repeats = self.choices(variants, k=self.choice([0, 0, 1, 2]))
        return [(prefix, value, kind, suffix), *self._bare(repeats, kind)]

    def _telling(self) -> list[_Mention]:
        kind = self.choice([*_DISTINCTIVE_PII_FORMATS, "card"])
        if kind != "card":
            return self._bare([self._fill(_DISTINCTIVE_PII_FORMATS[kind])], kind)
        digits = self._fill("#" * 15)
        return self._bare([digits + str(-luhn_remainder(digits + "0") % 10)], kind)

    def _number(self) -> list[_Mention]:
        formats = self.choice(
            [
                _NON_PII_NUMBER_FORMATS,
                _NON_PII_NUMBER_FORMATS,
                "#|##",
                "##|###",
                "###|####",
            ]
        )
        numbers = " ".join(
            self._fill(formats) for _ in range(self.choice([1, 1, 1, 2, 3, 6]))
        )
        return self._bare([numbers] * self.choice([1, 1, 3]), None)

    def _idle_cue(self) -> list[_Mention]:
        """Generate a negative example: a cue word that is not followed by PII."""
        kind = self.choice(list(CUES))
        suffixes = [
            f" {self.word()}",
            f" {self._fill('#|##|20##|#.#')}",
            f": {self.word()}",
        ]
        suffixes += [f". {self.phrase()}", f" {self.word()}. {self.phrase()}"]
        return [("", self._cue(kind) + self.choice(suffixes), None, "")]

    def _bare(self, values: list[str], kind: str | None) -> list[_Mention]:
        return [("", value, kind, self._tail()) for value in values]

    def _introduction(self, kind: str) -> str:
        cue = self.choice([str.lower, str.lower, str.capitalize, str.upper])(
            self._cue(kind)
        )
        separators = [": ", ": ", " ", f" {self.word()} "]
        if kind != "name":
            separators += [". ", f" {self.word()}: ", f" {self.word()} {self.word()} "]
        return cue + self.choice(separators)

    def _cue(self, kind: str) -> str:
        return self.choice(CUES[kind].split())

    def _proper(self) -> str:
        return (self.word() + self.word()).capitalize()

    def _tail(self) -> str:
        return self.choice(["", "", "", ",", f". {self.phrase(1, 1)}"])

    def _fill(self, formats: str) -> str:
        template = self.choice(formats.split("|"))
        return "".join(
            self.choice(_PLACEHOLDER_CHARSETS.get(symbol, symbol))
            for symbol in template
        )
