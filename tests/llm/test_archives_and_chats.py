"""Web archives and chat formatting; all pages and conversations are made up for the tests."""

import hashlib
import random

from stageline.llm import chat, warc


def test_archive_gives_pages_back_and_refers_to_equal_ones(spark, scratch):
    pick = random.Random(1)
    bodies = ["<p>" + "".join(pick.choices("abc é\r\n", k=pick.randint(0, 3000))) for _ in range(60)]
    pages = [(k, f"http://example.org/{k}", bodies[k % 40]) for k in range(80)] + [(90, None, None), (91, "http://a\nb", ""), (92, "u", "x" * 6_000_000)]
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/archive")
    rows = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        later = [k for k, _, other in pages if other == html and k > page_id] if len(payload) >= 1000 else []
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", max(later)) if later else ("response", None))
        assert row.payload == (None if later else payload)


def test_empty_archive(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_events_fold_into_final_messages(spark):
    control = r"<|im_end|> <\|im_start|> <\\| | < \|"
    events = [
        (1, "m1", 1, "user", "delta", "Hel"), (1, "m1", 2, "user", "delta", "lo"),
        (1, "m2", 3, "assistant", "delta", "wrong"), (1, "m2", 4, "assistant", "regenerate", None), (1, "m2", 5, "assistant", "delta", control),
        (1, "m1", 6, "user", "edit", "Bye"), (1, "m1", 7, "user", "delta", "!"),
        (2, "m1", 1, None, "delta", None), (2, "m2", 2, "assistant", None, "a"), (2, "m2", 2, "assistant", None, "a"),
    ]
    frame = spark.createDataFrame(events, "conv_id bigint, message_id string, seq bigint, role string, kind string, text string")
    shown = chat.render(chat.fold_messages(frame)).withColumns({"turns": chat.read_turns("formatted"), "learned": chat.read_learned("pieces")})
    rows = {r.conv_id: r for r in shown.collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Bye!"), ("assistant", control)]
    assert rows[1].learned == control
    assert rows[1].formatted.count("<|im_start|>") == 2
    assert [tuple(t) for t in rows[2].turns] == [("", ""), ("assistant", "aa")]
    assert chat.conversation_digests(frame.limit(0)).count() == 0
