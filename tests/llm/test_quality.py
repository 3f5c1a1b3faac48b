from modelkeel.llm.quality import QualityRules, clean_lines
from tests.llm.corpus import collect_by_doc_id, df_from_texts, generate_prose

# Synthetic navigation, boilerplate and spam lines, each mapped to the count column of the rule that should remove it.
BAD_LINES = {
    "Home | Products | About us | Contact.": "n_navigation_lines",
    "Shop > Garden > Tools": "n_navigation_lines",
    "  Read more...": "n_navigation_lines",
    "This site uses cookies to improve your visit.": "n_boilerplate_lines",
    "Buy Buy Buy Buy Buy Buy now now now.": "n_boilerplate_lines",
    "a heading without any end": "n_punctuation_lines",
    "cheap$$$ pills### here***.": "n_punctuation_lines",
    "BEST!! DEAL!! EVER!!": "n_punctuation_lines",
}

GOOD_LINES = [
    'She asked: "Is it 5% or 6%?"',
    "Really?!",
    "这是一个句子。",
    "The steps are these:",
    "",
    "The first sentence ends. The second is cut",
    f"{generate_prose(30, 5)} That is why a privacy policy matters.",
    "The pipe in a | b sends the output of one command to the next, and so does the one in c | d of course.",
]


def test_each_bad_line_is_removed_by_its_rule(spark):
    before = generate_prose(40, 1)
    after = generate_prose(40, 2)
    rows = (
        clean_lines(
            df_from_texts(spark, [f"{before}\n{line}\n{after}" for line in BAD_LINES])
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, rule in zip(rows, BAD_LINES.values(), strict=True):
        assert (row.text, row.kept) == (f"{before}\n{after}", True)
        assert {name: row[name] for name in BAD_LINES.values()} == {
            name: name == rule for name in BAD_LINES.values()
        }


def test_good_lines_are_unchanged(spark):
    text = "\n".join(GOOD_LINES)
    row = clean_lines(df_from_texts(spark, [text])).first()
    assert (row.text, row.kept, row.lost_share) == (text, True, 0)


def test_document_is_rejected_when_too_much_text_is_removed(spark):
    good_line = "aaaaaa bbbbbb cccccc dddddd eeeeee ffffff gggggg hhhhhh iiiiii jjjjjj kkkkkkkkk."
    docs_df = df_from_texts(
        spark,
        [f"{good_line}\n{'x' * 30}", f"{good_line}\n{'x' * 31}", "Too short.", None],
    )
    assert collect_by_doc_id(clean_lines(docs_df), "kept") == [
        True,
        False,
        False,
        False,
    ]
    assert collect_by_doc_id(
        clean_lines(docs_df, QualityRules(max_lost_share=0.5)), "kept"
    ) == [True, True, False, False]


def test_empty_phrase_lists_match_nothing(spark):
    rules = QualityRules(navigation_labels=(), boilerplate_phrases=())
    assert (
        clean_lines(df_from_texts(spark, ["Read more.\nAll rights reserved."]), rules)
        .first()
        .lost_share
        == 0
    )
