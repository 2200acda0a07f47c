"""Decontamination, licences, rules, surrogates, pages and URLs on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from keyloom.llm.decontaminate import find_benchmark_text, without_spans
from keyloom.llm.html_text import extract_text, main_text
from keyloom.llm.licences import PHRASES, SuffixAutomaton, scan_licences
from keyloom.llm.quality_rules import apply_rules
from keyloom.llm.surrogates import Surrogates, collisions, entities, replace_personal_data
from keyloom.llm.url_filter import filter_urls

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text, pattern=ALNUM):
    return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def contaminated():
    draw = random.Random(5)
    make = lambda n: " ".join(draw.choice("abcdefghij") + str(draw.randrange(30)) for _ in range(n))
    items = [(1, make(40)), (2, make(13)), (3, "Short item"), (4, ""), (5, None), (6, make(20)), (1, make(15)), (None, make(14))]
    texts = ["", None, "short, ITEM!", "short x item", make(300)]
    for _, body in items:
        words = (body or "").split()
        texts += [f"{make(20)} {' -- '.join(words[2:17])} {make(9)}", f"{make(5)} {' '.join(words[:12])}", (body or "") + " " + (body or "").upper()]
    return list(enumerate(texts)) + [(0, "")], items


@pytest.mark.parametrize("most", [10**6, 0])
def test_benchmark_hits_equal_a_plain_search(spark, contaminated, most):
    docs, items = contaminated
    rows = spark.createDataFrame([(i, x, 1) for i, x in docs], "doc_id long, text string, n_hit int")
    found = find_benchmark_text(rows, spark.createDataFrame(items, "item_id long, text string"), max_sent=most, carry=("doc_id", "text"))
    want = []
    for doc, text in docs:
        words, hit, ids = _words(text), set(), set()
        for item, body in items:
            own = _words(body)
            size = min(13, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == own[a : a + size]:
                        hit |= set(range(b, b + size))
                        ids.add(item)
        want.append((doc, len(words), len(hit), sorted(ids - {None})))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(want)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in found.collect())
    left = {r.doc_id: r for r in without_spans(found).collect()}
    assert left[1].text is None and _words(left[2].text) == [] and left[3].text == "short x item"


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string")).collect()] == [(1, 2, 0, [], [])]


def test_automaton_gives_longest_common_runs():
    draw = random.Random(1)
    for _ in range(60):
        templates = [[draw.randrange(4) for _ in range(draw.randint(1, 12))] for _ in range(3)]
        text = [draw.randrange(5) for _ in range(30)]
        runs = {tuple(t[a:b]) for t in templates for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        longest = [max((n for n in range(1, e + 1) if tuple(text[e - n : e]) in runs), default=0) for e in range(len(text) + 1)]
        found = {end: (length, places) for end, length, places in SuffixAutomaton(templates).runs(text)}
        assert {e: n for e, n in enumerate(longest) if n and (e == len(text) or longest[e + 1] <= n)} == {e: n for e, (n, _) in found.items()}
        for end, (length, places) in found.items():
            for template, at in places.items():
                assert templates[template][at - length : at] == text[end - length : end]


def test_licences(spark):
    texts = ["Released under the MIT License.", "mit; license MIT license, Apache License", None, "", "The license", "General public license general PUBLIC license",
             "x. This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "licensed under the sun", "mit", "license mit"]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = _words(text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in places}
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
    assert (found[7].labels, found[8].labels, found[4].score) == ("cc-by-nc", "", 0.0)


def test_rules_equal_plain_counts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a b c", "a a a a a", "x y z x y z x", "#1 $2 <a|b> %&*\n#1 $2 <a|b> %&*\n\n\n", "p q\r\np q\r\np q"]
    texts += [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 90))).replace("a b", "a\nb") for _ in range(60)]
    found = {r.doc_id: r for r in apply_rules(spark.createDataFrame([(i, x, "s") for i, x in enumerate(texts)], "doc_id long, text string, source string")).collect()}
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert row.kept <= (not failed)


def test_documents_of_shared_lines_are_rejected(spark):
    line = " ".join(f"menu{i}" for i in range(60))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))  # no two alike
    rows = [(i, f"{line}\n{own(i)[:40]}" if i < 12 else own(i), "host") for i in range(40)] + [(99, line, "other"), (100, line, None)]
    kept = {r.doc_id: r.kept for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i >= 12 for i in range(40)} | {99: True, 100: True}


def test_lines_count_by_documents_whatever_the_size_of_the_host(spark):
    line, short = "Subscribe to our weekly letter.", "Thank you."
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    text = lambda i: f"{line}\n{own(i)}\n\n {line.upper()}\n{short}" if i < 12 else f"{own(i)}\n{short}"
    rows = [(i, text(i), "large") for i in range(1000)] + [(2000 + i, text(i), "small") for i in range(9)] + [(3000, "\n".join([line] * 60), "large"), (3001, None, "large")]
    found = {r.doc_id: r for r in apply_rules(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")).collect()}
    assert all(found[i].text == (f"{own(i)}\n\n{short}" if i < 12 else text(i)) and found[i].kept for i in range(1000))
    assert all(found[2000 + i].text == text(i) for i in range(9))
    assert (found[0].lost_chars, found[12].lost_chars, found[3001].text) == (2 * len(line) + 1, 0, None)
    assert (found[3000].text, found[3000].lost_chars, found[3000].kept) == ("", 60 * len(line), False)


# Made-up personal data.
PERSONAL = ("Mail jo.99@mail7.example.com or JO.99@MAIL7.EXAMPLE.COM; call +1 (017) 555-7713 or 017 555 7713. Card 4111 1111 1111 1111, host 10.20.30.40, "
            'token = "9a8b7c6d5e4f", Dr. Anna Smith met Anna Smith and Иван Петров. Version 4.0.1 of 2021-03-04.')


def test_surrogates_keep_type_format_and_identity():
    keyed = Surrogates(b"k")
    found = list(entities(PERSONAL, keyed))
    assert [x.kind for x in found] == ["email", "email", "phone", "phone", "card", "ip", "secret", "person", "person", "person"]
    new = [x.surrogate for x in found]
    assert new[0].upper() == new[1] and re.sub(r"\D", "", new[2])[1:] == re.sub(r"\D", "", new[3]) and new[7] == new[8]
    assert all(PERSONAL[x.start : x.end].lower() != x.surrogate.lower() for x in found)
    assert re.fullmatch(r"\+1 \(\d{3}\) 555-\d{4}", new[2]) and re.fullmatch(r"(\d{4} ){3}\d{4}", new[4]) and re.fullmatch(r"[0-9a-f]{12}", new[6])
    assert [x.surrogate for x in entities(PERSONAL, Surrogates(b"other"))] != new


def test_names_of_all_scripts_are_found_and_changed():
    # Made-up people.
    names = ["William Turner", "Dr. 王小明", "Dr. 김민준", "Dr. さくら", "Dr. محمد", "Dr. משה", "Dr. राम", "Dr. สมชาย", "Dr. Łukasz Šimić", "Dr. Li", "Светлана Орлова"]
    for key in range(60):
        keyed = Surrogates(b"%d" % key)
        for name in names:
            found = list(entities(f"So {name}, they say.", keyed))
            value = name.removeprefix("Dr. ")
            assert [f"So {name}, they say."[x.start : x.end] for x in found] == [value] and found[0].surrogate != value
    assert not list(entities("William said so. Anna était là. Анна сказала.", Surrogates(b"k")))
    assert [x.surrogate for x in entities("Zork Turner and Anna Smith", Surrogates(b"k", [["Zork", "Blip"]]))][0].startswith("Blip ")
    short = [a + b for a in "bcdfghjklm" for b in "aeiou"]
    assert len({Surrogates(b"k").spelled(x, "last") for x in short}) == len(short)


def test_parts_of_found_names_go_too(spark):
    # Made-up people.
    text = "William Turner left. Turner said that William was tired; TURNER's car, not Turnerfield. Dr. Anne-Marie Brown has brown hair. Marie! Dr. \u738b\u5c0f\u660e\u3002\u738b\u5c0f\u660e\u8bf4"
    keyed = Surrogates(b"k")
    found = entities(text, keyed)
    assert [text[x.start : x.end] for x in found] == ["William Turner", "Turner", "William", "TURNER", "Anne-Marie Brown", "Marie", "王小明", "王小明"]
    first, last = found[0].surrogate.split()
    assert [x.surrogate for x in found[1:4]] == [last, first, last.upper()]
    new = replace_personal_data(spark.createDataFrame([(text,)], "text string"), key=b"k").first().text
    assert not re.search(r"William|Turner\b|TURNER|\u738b\u5c0f\u660e", new) and "Turnerfield" in new and "brown hair" in new


def test_addresses_and_accounts_stay_distinct_and_valid():
    # Made-up addresses and accounts.
    keyed = Surrogates(b"k")
    mails = ["a@foo.org", "a@foo.org.example", "a@foo.org.example.com", "a@foo.org.example.example"]
    assert len({entities(x, keyed)[0].surrogate for x in mails}) == len(mails)
    for value in ("GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "NO9386011117947"):
        (found,) = entities(f"To {value}.", keyed)
        new = found.surrogate.replace(" ", "")
        assert found.kind == "iban" and found.surrogate != value and len(found.surrogate) == len(value) and new[:2] == value[:2]
        assert int("".join(str(int(x, 36)) for x in new[4:] + new[:4])) % 97 == 1
    for value in ("2001:db8::ff00:42:8329", "fe80::1", "2001:0DB8:0000:0000:0000:FF00:0042:8329"):
        (found,) = entities(f"host {value}, up", keyed)
        assert found.kind == "ipv6" and ":" in found.surrogate
    assert entities("host 2001:db8::1", keyed)[0].surrogate == entities("host 2001:0db8:0:0:0:0:0:1", keyed)[0].surrogate
    assert not entities("At 12:34:56 std::vector a[1::2] ab::cd 1:2:3", keyed)


def test_permutation_is_one_to_one():
    keyed = Surrogates(b"k")
    for size in (2, 7, 100, 1000):
        assert sorted(keyed.permuted(i, size, "t") for i in range(size)) == list(range(size))
        assert sorted(keyed.moved(i, size, "t") for i in range(size)) == list(range(size)) and all(keyed.moved(i, size, "t") != i for i in range(size))


def test_personal_data_is_replaced_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, PERSONAL, 1), (2, None, 2), (3, "", 3), (4, "Clean text, 12 of 40.", None)], "doc_id long, text string, entities int")
    found = {r.doc_id: r for r in replace_personal_data(docs, key=b"k", found="entities").collect()}
    assert "example.com" in found[1].text and "jo.99" not in found[1].text and found[1].text.endswith("Version 4.0.1 of 2021-03-04.")
    assert (found[2].text, found[3].text, found[4].text, found[4]["entities"]) == (None, "", "Clean text, 12 of 40.", [])
    many = spark.createDataFrame([(i, f"a{i}@b.org 10.0.{i % 250}.7 call 200 300 {1000 + i}") for i in range(900)], "doc_id long, text string")
    assert collisions(many, key=b"k").count() == 0


def test_main_text(spark):
    article = "<h1>Ti&eacute;tle</h1><p>A para<b>graph</b>, long enough. It goes on,\n and on.<br>Next<p>Short.<ul><li>one<li>two</ul>"
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home, sweet home.</a></nav>
        <div class="cookie-notice">We use cookies, as all do. Really, we do.</div><article>{article}<div id=comments><p>Nice, very nice! Truly, {"a long comment, " * 30}</p></div></article>
        <aside>More, and more.</aside><form>Name <input name=a></form><footer>&copy; me.</footer></body></html>"""
    want = "Tiétle A paragraph, long enough. It goes on, and on. Next Short. one two"
    assert main_text(page) == want
    assert main_text(f"<body><div class=ad>Buy.</div><div>{article}</div>") == want
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<"), (5, "u", "plain, text"), (5, "u", "<p a='x>unclosed quote"), (6, "u", "<div>" * 3000 + "deep.")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found][:5] == [want, "", "", "<", "plain, text"] and found[-1].text == "deep."


def test_wrappers_with_the_text_of_a_page_stay():
    text = "<p>A paragraph, long enough. It goes on, and on.</p><p>So does this one, to the end.</p>"
    want = "A paragraph, long enough. It goes on, and on. So does this one, to the end."
    side = "<div class=sidebar>More, and more.</div>"
    for name in ("html", "body", "main", "article", "div"):
        assert main_text(f'<{name} class="home right-sidebar comments-open">{side}{text}</{name}>') == want
    assert main_text(f"<body><form id=aspnet><div class='has-header'>{side}<div>{text}</div></div></form><div>&copy; me</div>") == want
    assert main_text(f"<main><h1>Title</h1><form>{text}</form></main>") == f"Title {want}"
    for head in ("<title>T</title>", "<title>T</title><noscript><style>p {}</style>"):
        assert main_text(f"<html><head>{head}<body>{text}</body></html>") == want
    assert main_text(f"<head><title>T</title>{text}") == want
    replies = "<p>Nice, very nice! Truly, a long comment.</p>" * 30
    assert main_text(f"<body><div>{text}</div><div id=comments>{replies}</div>") == want
    assert main_text(f"<body><div>{text}</div><form>Name, and address.</form>") == want
    assert main_text(f"<body><div class=ad>{'Buy this, and that. ' * 30}</div><div>{text}</div>") == want


def test_all_main_text_stays():
    text = "<p>A paragraph, long enough. It goes on, and on.</p>" * 9
    want = " ".join(["A paragraph, long enough. It goes on, and on."] * 9)
    assert main_text(f"<body><h1>Head<b> </b>line</h1><div>{text}</div></body>") == f"Head line {want}"
    assert main_text(f"<body><h1>Site</h1><article><h1>Title</h1>{text}</article></body>") == f"Title {want}"
    assert main_text(f"<body><h1><a href='/'>Site</a></h1><div>{text}</div></body>") == want
    assert main_text(f"<body><div>{text}</div><section><h2>End</h2><p>Short, then.</p></section><div>&copy; me</div></body>").startswith(f"{want} End Short, then.")
    assert main_text(f"<main><article>{text}</article></main><article><p>Short, then.</p></article>") == f"{want} Short, then."
    named = '<h2 class="section-header">Part</h2><table><tr><th class="header">Key<td>1</table><p class="related-work">Others did so.</p>'
    assert main_text(f"<article>{text}{named}<p class=advert>Buy.</p></article>") == f"{want} Part Key 1 Others did so."


def test_hidden_text_goes():
    text = "A paragraph, long enough. It goes on, and on."
    for hidden in ("<span hidden>no <span>not</span> this</span>", '<a style="color: red; display:none" href="/">no</a>', "<b hidden=''>no<i>no</i>"):
        assert main_text(f"<article><p>{text}{hidden}</p><p>So.</p></article>") == f"{text} So."
    for shown in ('<span title="a hidden gem">yes</span>', '<span data-x="display:none">yes</span>', "<i class=x>yes</i>"):
        assert main_text(f"<article><p>{text} {shown}</p><div title='the hidden one'>So.</div></article>") == f"{text} yes So."


def test_urls(spark):
    urls = ["http://a.Example.NET/en/1?x", "https://example.net/en", "http://b.net/", "http://b.net", "http://example.com/de/x#y", "http://x.org/fr/", "no url", None, "http://spam-farm.example.com/fr/3", "HTTP://u://v?w"]
    examples = spark.createDataFrame([("http://spam-links.example.com/buy", 1), ("http://spam.example.org/x", 1), ("http://news.example.com/fr/3", 0), ("http://b.example.org/en/4", 0)], "url string, label int")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, examples, blocked=["net/", "example.com/de/"], allowed=["example.net/en/", "org/fr/"]).collect()}
    assert [found[i].rule for i in range(10)] == ["example.net/en/", "net/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 4, 5, 8)] == ["allow", "block", "block", "block", "allow", "block"]
    assert (found[0].host, found[0].path, found[6].host, found[7].path, found[9].host, found[9].path) == ("a.example.net", "/en/1", "", "", "u:", "//v")
