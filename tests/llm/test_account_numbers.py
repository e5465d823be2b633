"""International account numbers with other words and numbers around them.

The numbers are the published examples of their countries, not real accounts."""

from __future__ import annotations

import pytest

from fitlake.llm.personal_data import redacted, spans_in

GERMAN, BRITISH, NORWEGIAN = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"


@pytest.mark.parametrize("number", [GERMAN, BRITISH, NORWEGIAN, GERMAN.replace(" ", "")])
@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " 2024 17", " EUR", ", BIC X", " Bank", f" {BRITISH}"])
@pytest.mark.parametrize("before", ["", "IBAN ", "ACCOUNT NO "])
def test_numbers_end_before_the_next_word(number, before, after):
    text = before + number + after
    found = [text[a:b] for kind, a, b in spans_in(text) if kind == "iban"]
    assert found == [number, *([BRITISH] if BRITISH in after else [])]
    assert number not in redacted(text)


def test_wrong_check_digits_are_no_number():
    assert not [s for s in spans_in("DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") if s[0] == "iban"]


def test_a_code_before_the_number_does_not_hide_it():
    text = f"AB12 {GERMAN} BIC COBADEFFXXX"
    assert [text[a:b] for kind, a, b in spans_in(text) if kind == "iban"] == [GERMAN]
