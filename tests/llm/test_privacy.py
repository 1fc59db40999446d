import hashlib
import re

from tablewright.llm import jobs, privacy
from tests.llm.cases import documents, empty_documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Made-up contacts and numbers, right and wrong ones, side by side and in long runs.
TEXTS = [
    "🙂é a@b.c_d@e.fg x.y@z, @q.r a@b..c mail: A.B+c@d-e.example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 0000255.01.2.3 99999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 5500000000000004 79927398713",
    "+1 (555) 010-9999 +49.30.123456 +12 +1-2-3-4-5-6-7-8-9-0-1-2-3-4-5-6 ++1 555 01 02 03)", "1 " * 20000, "a" * 50000 + "@", "9" * 30000,
]


def plain_spans(text):
    found = {k: [] for k in PATTERNS}
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found[kind].append(f"{kind}:{m.start()}:{m.end()}")
    return found


def check(spark, docs, rows):
    for r in rows:
        found = plain_spans(docs[r.doc_id])
        base = [s for k in PATTERNS for s in found[k]]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(found[k]) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.spans.split(",")[:len(base)] == base if base else not r.spans


def test_equals_plain_patterns(spark, small_dir, tmp_path):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    check(spark, texts, rows)
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, dict(enumerate(TEXTS)), jobs.personal_data(spark, str(tmp_path)).collect())


def test_words_that_disclose_go_and_common_ones_stay(spark):
    known = [f"Filler {n} text. Ask Zyxwv (z@example.com) about the plan{n}." for n in range(3)]
    common = [f"Call the office {n}" for n in range(40)] + ["Write to the +1 555 010 9999 the end", "Or the +1 555 010 9999 the start"]
    clean = {r.doc_id: r.text for r in privacy.sanitise(documents(spark, known + common)).collect()}
    assert clean[0] == " 0 .   (<email>)  the plan0."
    assert clean[43] == "Write to the <phone> the end" and clean[5] == common[2]


def test_every_telling_word_near_an_address_goes_from_the_whole_text(spark):
    # Made-up people and addresses.
    plain = [f"Contact me at noon, or write a note on day {n}. Later we spoke." for n in range(60)]
    known = [f"Contact Jane Zyxwv at zyxwv@example.com on day {n}. {'Later we spoke. ' * 5}ZYXWV and Jane spoke." for n in range(2)]
    other = ["Later Jane Zyxwv spoke."]
    clean = {r.doc_id: r.text for r in privacy.sanitise(documents(spark, plain + known + other), remove_at=2).collect()}
    assert clean[60] == f"Contact <term> <term> at <email> on day 0. {'Later we spoke. ' * 5}<term> and <term> spoke."
    assert clean[0] == plain[0] and clean[62] == other[0]


def test_long_contact_lists(spark):
    # Made-up contacts, too many to look each one up from the start of the text.
    text = " ".join(f"Ask é{n} at user{n}@example{n}.com now." for n in range(5000))
    other = text.replace("now", "later")
    clean = {r.doc_id: r.text for r in privacy.sanitise(documents(spark, [text, other, "No contact."])).collect()}
    assert clean[0].count("<email>") == 5000 and not re.search(r"é\d", clean[0]) and clean[2] == "No contact."
    clean = {r.doc_id: r.text for r in privacy.sanitise(documents(spark, [text, other]), generalise_at=2).collect()}
    assert clean[1] == re.sub(PATTERNS["email"], "<email>", other) and len(clean) == 2


def test_overlapping_spans_are_masked_once(spark):
    text = "Card +4111 1111 1111 1111 and 1.2.3.4 mail 5.6.7.8@example.com"
    assert privacy.sanitise(documents(spark, [text])).first().text == "Card +<card> and <ip> mail <ip>"


def test_odd_rows(spark):
    odd = odd_documents(spark)
    rows = privacy.sanitise(odd)
    assert rows.columns == odd.columns
    got, before = (sorted(map(str, t.collect())) for t in (rows, odd))
    assert sum(a not in before for a in got) == 2 and len(got) == len(before)
    assert privacy.sanitise(empty_documents(spark)).count() == 0
