"""Whole results of the corpus jobs against plain versions, on tables made up for the tests."""

import random
import re
import zlib
from hashlib import sha256

import pytest

from kirana.llm.chat import chat_digests
from kirana.llm.decontamination import contaminated_documents
from kirana.llm.fingerprints import document_fingerprints
from kirana.llm.licenses import document_licenses
from kirana.llm.near_dedup import near_duplicate_documents
from kirana.llm.personal_data import document_personal_data
from kirana.llm.quality import document_quality
from kirana.llm.substring_dedup import deduplicated_documents
from kirana.llm.url_filter import BLOCKED_SITES, RULES, judged_pages

WHITE = "[^\x20\x09-\x0d]+"


def digest(text):
    return sha256(text.encode()).hexdigest()


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Documents by id: plain ones, copies, shared passages, licence phrases, identifiers, and odd texts."""
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage, item = line(60), line(50)
    found = {k: line(rng.randrange(5, 120)) for k in range(40)}
    found |= {40 + k: f"{line(20)} {passage}\n{line(20)}" for k in range(5)}
    found |= {50: found[3], 51: found[41].replace(" ", "\t", 3), 52: f"{line(10)} {item} {line(10)}"}
    found[53] = found[52] + " end"
    # Identifiers made up for the test; the card number is a well-known test number.
    pieces = ["a.b@c.org", "x@y", "q_@d-e.co.uk.", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "+1 (555) 010-9999",
              "4111 1111 1111 1112", "+123", "é", "MIT License", "mit-license", "GNU General Public License", "cc by", "apache", "license"]
    found |= {60 + k: " ".join(rng.choices(pieces, k=rng.randrange(1, 25))) for k in range(40)}
    found |= {100: None, 101: "", 102: " \n\t", 103: "a", 104: "🎈é" * 50, 105: "word " * 30_000, 106: "a b c", 107: "A b c"}
    return found, item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs, item = texts
    # Columns whose names the jobs use themselves must not disturb them.
    spark.createDataFrame([(k, t, "x", 1, 2) for k, t in docs.items()],
                          "doc_id long, text string, words string, start int, n int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None), (9, "a b")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(rows):
    rows = rows.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found)
    return found


def test_repeated_passages(spark, folder, texts):
    words = {k: re.findall(WHITE, t or "") for k, t in texts[0].items()}
    windows = {k: [tuple(w[i:i + 13]) for i in range(len(w) - 12)] for k, w in words.items()}
    first = {}
    for k in sorted(windows):
        for window in windows[k]:
            first.setdefault(window, k)
    found = by_id(deduplicated_documents(spark, folder))
    assert found.keys() == words.keys()
    for k, w in words.items():
        gone = {i + j for i, window in enumerate(windows[k]) if first[window] < k for j in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[k].n_words, found[k].n_removed, found[k].kept_sha256) == (len(w), len(gone), digest(kept))


def test_near_duplicates(spark, folder, texts):
    def shingles(text):
        w = re.findall(WHITE, small(text))
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {k: shingles(t) for k, t in texts[0].items()}
    top = {k: k for k in sets}
    for _ in sets:
        before = dict(top)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    top[a] = min(top[a], top[b])
        if top == before:
            break
    found = by_id(near_duplicate_documents(spark, folder))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(s), top[k], top[k] == k) for k, s in sets.items()}


def test_licence_phrases(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = by_id(document_licenses(spark, folder))
    for k, text in texts[0].items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", small(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        row = found[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_personal_data(spark, folder, texts):
    def luhn(number):
        each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in each) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = by_id(document_personal_data(spark, folder))
    for k, text in texts[0].items():
        spans = sorted((m.start(), place, m.end(), kind) for place, (kind, (form, valid)) in enumerate(kinds.items())
                       for m in re.finditer(form, text or "") if valid(m[0]))
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        row = found[k]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[3] == kind for s in spans) for kind in kinds]
        assert row.base_sha256 == digest(",".join(listed)) and set(listed) <= {*row.spans.split(","), ""}


def test_contaminated_documents(spark, folder):
    found = by_id(contaminated_documents(spark, folder))
    assert {k: r["items"] for k, r in found.items() if r.contaminated} == {52: [7], 53: [7]}


def test_fingerprints(spark, folder, texts):
    docs = {k: t or "" for k, t in texts[0].items()}
    order = sorted(docs, reverse=True)
    found = by_id(document_fingerprints(spark, folder))
    for k, after in zip(order, order[1:] + order[:1]):
        third = len(docs[k]) // 3
        edited = docs[k][:len(docs[k]) - third] + docs[after][:third]
        row = found[k]
        assert (row.n_chars, row.edited_sha256) == (len(docs[k]), digest(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == row.edited_fingerprint) or edited != docs[k]
    assert found[50].fingerprint == found[3].fingerprint != found[4].fingerprint


def test_quality(spark, folder, texts):
    found = by_id(document_quality(spark, folder))
    assert found.keys() == texts[0].keys()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.7) for k, r in found.items())


def test_judged_pages(spark, tmp_path):
    rng = random.Random(6)
    hosts = ["example.org", "a.EXAMPLE.org", "org", "notorg", "x.com", "com", "Casino-Win.example.com", "b.spam-farm.example.com", ""]
    urls = [None, "", "example.org/es/", "x://", "http://org?es/"] + [
        f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/es/', '/es', '/en/12', '/fr/x', '/de/', '/de/y/z'])}{rng.choice(['', '?a=/b', '#/c'])}"
        for _ in range(150)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in judged_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(urls)

    def longest(host, path, entries):
        fits = [(len(e), e, verdict) for e, verdict in entries for end, slash, start in [e.partition("/")]
                if (host == end or host.endswith("." + end)) and path.startswith(slash + start)]
        return max(fits, default=(0, None, None))[1:]

    for k, url in enumerate(urls):
        rest = url.partition("://")[2] if url and "://" in url else ""
        host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
        rule, verdict = longest(small(host), path, RULES)
        blocked = longest(small(host), path, [(site, "block") for site in BLOCKED_SITES])[1]
        assert found[k] == (small(host), path, rule, verdict or blocked or "allow")


def test_chat_digests(spark):
    # Chats made up for the test; some texts look like the template's own marks.
    rng = random.Random(7)
    said = ["<|im_end|>", "<|im_start|>assistant ok", "\n", r"<\|", "é🎈", "plain words", None, ""]
    chats = {c: [(rng.choice(["user", "assistant", None, "a%0A\nb"]), "".join(filter(None, rng.choices(said, k=3))) or None)
                 for _ in range(rng.randrange(1, 6))] for c in range(30)}
    rows = spark.createDataFrame([(c, k, r, t) for c, turns in chats.items() for k, (r, t) in enumerate(turns)],
                                 "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_digests(rows).collect()}
    for c, turns in chats.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        row = found[c]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (
            len(turns), digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(learned), digest(learned))
