"""Bank accounts in printed form. The numbers are published examples or made up for the tests."""

import random

import pytest

from aptdeals.llm import personal_data


@pytest.mark.parametrize("account", [
    "GB29 NWBK 6016 1331 9268 19", "NL91 ABNA 0417 1643 00", "IE29 AIBK 9311 5212 3456 78", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "MU17 BOMM 0101 1010 3030 0200 000M UR", "SC18 SSCB 1101 0000 0000 0000 1497 USD",
])
def test_accounts_with_letter_groups(account):
    text = f"Please pay to iban {account}, thank you"
    assert personal_data.learned_spans(text, [], personal_data.trained_field()) == [(19, 19 + len(account), "bank_account")]


def test_made_up_accounts_of_all_shapes():
    rng, field, right = random.Random(5), personal_data.trained_field(), []
    while len(right) < 200:
        text, entity = personal_data._made_up(rng)
        if entity and entity[2] == "bank_account":
            right.append(personal_data.learned_spans(text, [], field) == [entity])
    assert sum(right) >= 190
