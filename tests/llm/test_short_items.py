"""Short benchmark items with words replaced."""

import itertools
import math

import pytest

from aptdeals.llm import decontamination
from aptdeals.llm.words import word_hashes


@pytest.mark.parametrize("n", range(1, 15))
def test_every_allowed_replacement_is_found(n):
    item = [f"word{i}" for i in range(n)]
    block = decontamination.build_block([(7, " ".join(item))])
    replaced = n - min(decontamination.MIN_WORDS, math.ceil(decontamination.MIN_SHARE * n))
    texts = []
    for places in itertools.combinations(range(n), replaced):
        texts.append(" ".join(["so", *("other" if i in places else w for i, w in enumerate(item)), "it is"]))
    found = decontamination.find_leaks(*word_hashes(texts), block)
    assert [[(leak[0], leak[3]) for leak in leaks] for leaks in found] == [[(7, n - replaced)]] * len(texts)
