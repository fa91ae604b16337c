"""Large clusters of near copies: the same groups, with work in proportion to their size.  The texts are made up."""

import random

from hedonic.llm import similar_texts


def test_near_copies_are_linked_without_comparing_all_blocks(spark, monkeypatch):
    rng = random.Random(11)
    base = [f"w{rng.randrange(10_000)}" for _ in range(200)]

    def changed(words, places):
        return [f"x{rng.randrange(10_000)}" if i in places else w for i, w in enumerate(words)]

    texts = [(i, " ".join(changed(base, {rng.randrange(200)}))) for i in range(1200)]
    # A chain whose ends are linked to the copies only through its middle, and a text that almost links.
    chain = [changed(base, range(20, 35))]
    chain += [changed(chain[0], range(60, 75))]
    chain += [changed(chain[1], range(120, 135))]
    texts += [(2000 + i, " ".join(c)) for i, c in enumerate(chain)] + [(3000, " ".join(changed(base, range(0, 200, 12))))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    pieces, plain = [], similar_texts.pieces_of_work

    def counted(members, groups=None):
        work = plain(members, groups)
        pieces.append((work.select("work").distinct().count(), plain(members).select("work").distinct().count()))
        return work

    monkeypatch.setattr(similar_texts, "pieces_of_work", counted)
    whole = {r.doc_id: r.component_id for r in similar_texts.similar_text_groups(docs).collect()}
    assert not pieces and {whole[i] for i in (*range(1200), 2000, 2001, 2002)} == {0} and whole[3000] == 3000
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 40)
    assert {r.doc_id: r.component_id for r in similar_texts.similar_text_groups(docs).collect()} == whole
    again, all_blocks = pieces[0]
    assert again <= 40 and all_blocks > 400
