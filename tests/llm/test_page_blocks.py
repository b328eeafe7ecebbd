"""Text around elements whose content is left out."""

import pytest

from aptdeals.llm import html_text


@pytest.mark.parametrize("element", [
    '<svg class="i"/>', "<svg/>", '<svg title="a > b" />', "<svg-icon></svg-icon>", "<select-box></select-box>", "<template-part></template-part>",
    "<svg><path d='M0'/><text>gone</text></svg>", "<select><option>gone</select>", "<script >gone</script>",
])
def test_text_after_an_element_stays(element):
    blocks = html_text.page_blocks(f"<article><p>before</p>{element}<p>after</p></article>")
    assert [text for text, _ in blocks] == ["before", "after"]
