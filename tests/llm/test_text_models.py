"""Language identification, token counts and page extraction."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import language_id, main_text, token_count
from kpiforge.llm.common import read_table
from tests.llm.frames import SCHEMA, documents, odd_texts


def test_held_out_languages_are_recognised(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify_languages(docs.where(held_out), language_id.fit_languages(docs.where(~held_out)))
    right = found.join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("rejected").count() < 0.02 * found.count()


def test_texts_without_letters_are_undetermined(spark):
    model = language_id.LanguageModel((("aa", b"some words of the first language"), ("bb", b"andere woerter hier drin")))
    rows = language_id.identify_languages(documents(spark, [None, "", "12 !? ½ ²", "some words"]), model).collect()
    assert [(r.lang_pred, r.rejected) for r in sorted(rows)] == [("und", True)] * 3 + [("aa", False)]


def test_very_long_texts_keep_their_language():
    rng = random.Random(7)

    def words(syllables, n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n))

    # Made-up languages that share half of their syllables.
    shared, first, second = ([a + b + c for a in x for b in "aeiou" for c in "nrst"] for x in ("bdfg", "hklm", "pvwz"))
    model = language_id.LanguageModel((("aa", words(shared + first, 3_000).encode()), ("bb", words(shared + second, 3_000).encode())))
    text = words(shared + second, 300_000)
    assert len(text) > 3_000_000
    lang, _, rejected = language_id.classify(text, language_id._compressors(model))
    assert (lang, rejected) == ("bb", False)


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_count.default_vocabulary()
    octets = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *octets, *vocabulary.pieces], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rng = random.Random(5)
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choices("aethn  .\n▁é中😀\x00", k=40)) for _ in range(300)]
    counted = {r.doc_id: r.n_tokens for r in token_count.count_tokens(documents(spark, texts), vocabulary).collect()}
    assert [counted[i] for i in range(len(texts))] == [len(e.ids) for e in tokenizer.encode_batch(texts)]


def test_equal_scores_go_to_the_piece_that_starts_first():
    counter = token_count.TokenCounter(token_count.UnigramVocabulary((("a", -1.0), ("aa", -2.0), ("▁", -1.0))))
    assert counter.word("▁aa") == 2


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a> <a>News</a></nav>
<div class="ad">Buy now</div><article><header><h1>A &amp; B</h1></header><p>One  two<br>three</p><aside>See also</aside>
<div class="cookie-notice">We use cookies</div><form>Mail <input></form><p>Last&nbsp;<b>words</b> here
<section id="comments"><p>First!</p></section></article><footer>(c)</footer><script>var x="<p>no</p>"</script></body></html>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "v", None), (3, None, ""), (4, "w", "plain words"), (1, "u", PAGE)], "page_id long, url string, html string")
    costs = main_text.fit_tag_costs(pages)
    found = sorted(main_text.extract_pages(pages, costs).collect(), key=lambda r: r.page_id)
    assert [r.text for r in found] == ["A & B\nOne two\nthree\nLast words here"] * 2 + ["", "", "plain words"]
    assert costs["article"] > costs["p"]


def test_pages_keep_their_text_in_a_form_or_after_an_open_head():
    text = "Many words of the only text that this page has"
    menu = "<nav><a>Home</a></nav>"
    pages = [
        f"<html><head><title>T</title></head><body><form>{menu}<p>{text}</p><input></form></body></html>",
        f"<html><head><title>T</title><body>{menu}<p>{text}</p></body></html>",
        f"<head><title>T</title><p>{text}</p><form>Your mail <input></form>",
    ]
    assert [main_text.extract(page, {}) for page in pages] == [text] * 3


TEXT = "Many words of the only text that this page has"
AROUND_IT = {
    "comments as articles": f'<article><p>{TEXT}</p></article><article class="comment-body"><p>First! I was here before all of you others</p></article>',
    "comments inside the article": f'<article><p>{TEXT}</p><div id="comments"><article><p>First! I was here before all of you others</p></article></div></article>',
    "a longer form inside": f"<article><p>{TEXT}</p><form><p>{'Sign up for all of our letters ' * 5}</p><input></form></article>",
    "a notice without its end tag": f'<body><p class="notice">Closed today<p>{TEXT}</p>',
    "a notice before an article": f'<body><p class="notice">Closed today<article>{TEXT}</article>',
    "a wrapper that has no sidebar": f'<body><div class="no-sidebar"><p>{TEXT}</p></div>',
    "a wrapper with buttons": f'<body><div class="wrap social-on"><nav>Home</nav><p>{TEXT}</p></div>',
    "a wrapper named like a menu": f'<body><div class="menu-page-3"><p>{TEXT}</p></div>',
    "a sidebar's content": f'<article><p>{TEXT}</p></article><div class="sidebar-content"><p>{"See also our other pages " * 3}</p></div>',
    "list items without end tags": f'<body><ul><li class="share">Send<li>{TEXT}</ul>',
}


@pytest.mark.parametrize("case", AROUND_IT)
def test_only_the_text_itself_is_left(case):
    assert main_text.extract(f"<html><head><title>T</title></head>{AROUND_IT[case]}</html>", {}) == TEXT


def test_unclosed_and_stray_tags_take_linear_time():
    start = time.monotonic()
    for opened, closed in (("<p>", "</p>"), ("<div>", "</i>"), ("<b>", "<hr>"), ('<div class="ad">', "</div>"), ("<li>", "</ul>")):
        assert main_text.extract(f"<article>{TEXT}</article>" + opened * 100_000 + closed * 100_000, {}) == TEXT
    assert time.monotonic() - start < 60


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = language_id.fit_languages(docs)
    assert language_id.identify_languages(docs, model).isEmpty()
    assert token_count.count_tokens(docs, token_count.default_vocabulary()).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string, tag string, inside int")
    assert main_text.extract_pages(pages, main_text.fit_tag_costs(pages)).isEmpty()


def test_best_stretch_is_the_largest_sum():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        start, end = main_text.best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max(sums, default=0)


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    # Columns with names that the stages use themselves.
    docs = read_table(spark, folder, "documents").withColumns({"doc": F.lit(1), "copies": F.lit("x"), "plan": F.lit(2), "component_id": F.lit(3)})
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = docs.select("doc_id", "text").collect()
    assert 0.8 * before < len(left) < before and len(set(left)) == len(left)
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == columns and set(mixed.select("doc_id", "text").collect()) <= set(left)
    placed = corpus_pipeline.sharded(spark, mixed, folder)
    assert placed.count() == mixed.count() and placed.select("shard", "slot").distinct().count() == placed.count()


def test_pipeline_of_no_documents_gives_none(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()
