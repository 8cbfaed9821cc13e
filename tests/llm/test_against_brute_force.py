"""Operators against plain recomputations over small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np

from dumpworks.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    repeated_text,
    similar_documents,
    token_counts,
)
from dumpworks.llm.words import Texts


def words(rng, n):
    return ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def class_and_hash(word, frequent):
    data = np.frombuffer(word.encode(), np.uint8)
    classes, _, hashes = language_model.word_classes(Texts(data, np.array([0, len(data)])), frequent)
    return int(classes[0, 1]), hashes[0]


def class_of(word, frequent):
    return class_and_hash(word, frequent)[0]


def words_of_one_class(count):
    """Made-up words that the language model deals into the same class of rare words."""
    names = (f"q{i}" for i in range(100_000))
    return [name for name in names if class_of(name, np.zeros(0, np.uint64)) == 0][:count]


def test_benchmark_items_with_few_edits_are_found(frame, spark):
    rng = random.Random(1)
    item = " ".join(words(rng, 40))
    budget = len(item) * decontamination.ERRORS_PER_100 // 100
    changed = list(item)
    for i in range(budget):
        changed[i * len(item) // budget + 3] = "#"
    broken = item.replace("a", "zz").replace("b", "yy")
    texts = [f"{' '.join(words(rng, 30))} {t} {' '.join(words(rng, 30))}"
             for t in (item, item.upper().replace(" ", "\n "), "".join(changed), broken, "nothing")]
    found = decontamination.find_benchmark_text(frame(texts), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0), (3, budget)]


def test_short_benchmark_items_are_found_between_words(frame, spark):
    items = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "capital of Peru")], "item_id long, text string")
    docs = frame(["Q: who  wrote emma? A", "capital of Perugia, capital of Peru", "the capital of Perus", "who wrote Anna?"])
    found = decontamination.find_benchmark_text(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.start) for r in found) == [(1, 1, 0, 3), (2, 2, 0, 20)]
    assert decontamination.without_benchmark_text(docs, items).count() == 4
    assert decontamination.without_benchmark_text(docs, items, 1).count() == 2


def test_bit_parallel_distance_equals_the_table(frame):
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.best_match(a, b)[0] == min(row)


def test_repeated_passages_of_lines_go_wherever_they_stand(frame):
    rng = random.Random(3)
    lines = [" ".join(words(rng, 6)) for _ in range(60)]
    own = [[" ".join(words(rng, 5)) for _ in range(5)] for _ in range(3)]
    texts = ["\n".join(own[0] + lines), "\n".join(own[1] + lines + own[2]), "\n".join(own[2][:1]), "a\u0001\nb\u0001\u0003\nc"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(frame(texts)).collect()}
    assert [rows[i].text for i in (1, 3, 4)] == [texts[0], texts[2], texts[3]]
    assert rows[2].text == "\n".join(own[1] + own[2]) and (rows[2].n_lines, rows[2].n_removed) == (70, 60)


def test_short_repeated_passages_go_whole(frame):
    rng = random.Random(11)
    texts, wanted = [], []
    for size in (2, 3, 4, 5, 6) * 4:
        shared = [" ".join(words(rng, 6)) for _ in range(size)]
        for copy in range(3):
            before, after = ([" ".join(words(rng, 6)) for _ in range(rng.randint(0, 3))] for _ in range(2))
            texts.append("\n".join(before + shared + after))
            wanted.append("\n".join(before + after) if copy else texts[-1])
    one = " ".join(words(rng, 6))
    for text, left in ((f"{one}\n\nx1", None), (f"x2\n{one}\n\nx3", None), ("r\nr\nr", None), ("s\ns\ns\ns\ns", "s\ns"),
                       ("p\n\n\n\nq\n", None), ("x4\np\n\n\n\nq\nx5", "x4\nx5")):
        texts.append(text)
        wanted.append(text if left is None else left)
    rows = line_dedup.remove_repeated_passages(frame(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == wanted


def test_every_removed_passage_can_still_be_read(frame):
    rows = line_dedup.remove_repeated_passages(frame(["A\nB", "A\nB\nC\nD", "x\nB\nC\ny"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["A\nB", "B\nC\nD", "x\ny"]
    rows = line_dedup.remove_repeated_passages(frame(["A\nB", "B\nC", "A\nB\nC", "A\nB\nC\nz"])).orderBy("doc_id").collect()
    assert [r.text for r in rows][:2] == ["A\nB", "B\nC"] and "C" not in rows[3].text
    rng = random.Random(12)
    passages = [[f"{i} {j}" for j in range(rng.randint(2, 12))] for i in range(12)]
    texts = []
    for i in range(60):
        lines = [f"own {i} 0"]
        for k in range(rng.randint(1, 3)):
            passage = rng.choice(passages)
            first = rng.randint(0, len(passage) - 2)
            lines += passage[first:rng.randint(first + 2, len(passage))] + [f"own {i} {k + 1}"] * rng.randint(0, 1)
        texts.append("\n".join(lines))
    left = [r.text.split("\n") for r in line_dedup.remove_repeated_passages(frame(texts)).orderBy("doc_id").collect()]
    pairs = Counter(pair for text in texts for pair in zip(text.split("\n"), text.split("\n")[1:]))
    there = {pair for lines in left for pair in zip(lines, lines[1:])}
    assert {pair for pair, n in pairs.items() if n > 1} <= there
    assert sum(map(len, left)) < 0.6 * sum(text.count("\n") + 1 for text in texts)


def test_bytes_of_repeated_strings_are_removed_exactly(frame):
    rng = random.Random(4)
    shared = " ".join(words(rng, 90))
    texts = [" ".join(words(rng, 40)) + shared[a:b] + " ".join(words(rng, 40))
             for a, b in ((0, 400), (50, 249), (50, 250), (10, 330), (0, 0))]
    texts += [texts[0], "ab" * 300, "x" * 199, "y" * 200, "z" * 201]
    data = [t.encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for group_phrases in (repeated_text.GROUP_PHRASES, 1):
        for row in repeated_text.remove_repeats(frame(texts), group_phrases).collect():
            d = data[row.doc_id - 1]
            gone = {k for i in range(len(d) - 199) if count[d[i:i + 200]] > 1 for k in range(i, i + 200)}
            kept = bytes(c for i, c in enumerate(d) if i not in gone)
            spans = sum(i - 1 not in gone for i in gone)
            assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), len(gone), spans)
            assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats_in_long_documents_are_found_across_pieces(frame, monkeypatch):
    monkeypatch.setattr(repeated_text, "PARSE_BYTES", 700)  # sent to the tasks with the parser
    rng = random.Random(14)
    shared = " ".join(words(rng, 400))
    texts = [" ".join(words(rng, 900)) + shared + "é" * 150, shared[100:900] + "x" + shared[901:] + " ".join(words(rng, 300))]
    data = [t.encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in repeated_text.remove_repeats(frame(texts)).collect():
        d = data[row.doc_id - 1]
        gone = {k for i in range(len(d) - 199) if count[d[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(d) if i not in gone) and row.n_removed == len(gone) > 500


def test_language_model_beats_an_untrained_one_on_ordered_text(frame):
    rng = random.Random(5)
    docs = frame([" ".join("the cat sat on a mat".split() * rng.randint(2000, 3000)) for _ in range(60)])
    counts = language_model.word_counts(docs)
    frequent = language_model.frequent_words(counts)
    network = language_model.train_network(docs, frequent)
    test = frame(["the cat sat on a mat " * 5, "mat the a on cat sat sat the " * 4])
    ordered, mixed = (r.per_word for r in language_model.score_documents(test, counts, frequent, network).orderBy("doc_id").collect())
    assert ordered > mixed and ordered > -2.5


def test_rare_words_score_by_how_often_they_occur(frame, monkeypatch):
    often = " ".join(f"w{i}" for i in range(language_model.CLASSES - language_model.RARE_CLASSES))
    seen, once, unseen = words_of_one_class(3)
    docs = frame([f"{often} {often}"] * 30 + [f"{seen} " * 40 + once])
    counts = language_model.word_counts(docs)
    frequent = language_model.frequent_words(counts)
    test = frame([f"w1 w2 {word} w3" for word in (seen, once, unseen)])
    for common in (language_model.COMMON_WORDS, 1, 0):  # the last two join the counts
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        scored = language_model.score_documents(test, counts, frequent, language_model.WindowNetwork())
        forty, one, none = (r.log_likelihood for r in scored.orderBy("doc_id").collect())
        assert np.allclose([forty - none, one - none], np.log([41, 2]))


def test_scores_equal_the_network_written_out(frame):
    rng = random.Random(31)
    texts = [" ".join(rng.choices(words(rng, 400), k=300)) for _ in range(20)]
    docs = frame(texts)
    counts = language_model.word_counts(docs)
    frequent = language_model.frequent_words(counts)
    network = language_model.train_network(docs, frequent)
    seen = Counter(" ".join(texts).split())
    kinds = {word: class_of(word, frequent) for word in [*seen, "qqqqqqqq"]}
    totals = Counter()
    for word, n in seen.items():
        totals[kinds[word]] += n + 1
    parts, size = network.parts, language_model.GROUPS

    def softmax(x):
        return np.exp(x) / np.exp(x).sum()

    def likelihood(text):
        row, total = text.split(), 0
        for i, word in enumerate(row):
            hidden = parts["bias"].astype(float)
            for table, offset in zip(parts["context"], language_model.OFFSETS, strict=True):
                hidden = hidden + table[kinds[row[i + offset]] if 0 <= i + offset < len(row) else language_model.CLASSES]
            hidden = np.append(np.tanh(hidden), 1)
            group, member = divmod(kinds[word], size)
            total += np.log(softmax(hidden @ parts["group"])[group] * softmax(hidden @ parts["member"][group])[member])
            if kinds[word] >= len(frequent):
                total += np.log((seen[word] + 1) / (totals[kinds[word]] + 1))
        return total

    test = [texts[0], texts[1][:200].rsplit(" ", 1)[0] + " qqqqqqqq", "qqqqqqqq"]
    rows = language_model.score_documents(frame(test), counts, frequent, network).orderBy("doc_id").collect()
    assert np.allclose([r.log_likelihood for r in rows], [likelihood(t) for t in test], rtol=1e-4)


def test_rare_words_score_higher_in_their_usual_place(frame):
    rng = random.Random(32)
    often = [f"w{i}" for i in range(language_model.CLASSES - language_model.RARE_CLASSES)]
    one, two = "zebra", "tapir"
    texts = []
    for _ in range(60):
        parts = [["w1", "w2", one, "w3", "w4"], ["w5", "w6", two, "w7", "w8"]] * 60 + [often] * 2
        rng.shuffle(parts)
        texts.append(" ".join(w for part in parts for w in part + often[:40]))
    docs = frame(texts)
    counts = language_model.word_counts(docs)
    # Both words occur equally often and are kept out of the classes of frequent words.
    frequent = language_model.frequent_words(counts)
    own = np.array([class_and_hash(word, frequent)[1] for word in (one, two)])
    frequent = np.setdiff1d(frequent, own)
    network = language_model.train_network(docs, frequent)
    test = frame([f"w1 w2 {one} w3 w4", f"w1 w2 {two} w3 w4", f"w5 w6 {two} w7 w8", f"w5 w6 {one} w7 w8"])
    scores = [r.log_likelihood for r in
              language_model.score_documents(test, counts, frequent, network).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_token_counts_equal_the_best_split(frame):
    rng = random.Random(6)
    scores = {"▁": -2.0} | {w: -rng.random() * 9 - 1 for w in words(rng, 80)}
    unknown = min(scores.values()) - 10

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(found[s][0] + scores[word[s:end]], found[s][1] - 1) for s in range(end) if word[s:end] in scores]
            options.append((found[end - 1][0] + unknown, found[end - 1][1] - len(word[end - 1].encode())))
            found.append(max(options))
        return -found[-1][1]

    texts = [" ".join(words(rng, 50)) for _ in range(5)] + ["\U0001F600 a"]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(texts), scores).collect()}
    assert got == {i + 1: sum(best("▁" + w) for w in t.split()) for i, t in enumerate(texts)}


def test_quality_rules_keep_prose_and_reject_symbols(frame):
    rng = random.Random(7)
    prose = [" ".join(words(rng, 60)) + "." for _ in range(40)]
    junk = ["%%% ".join(words(rng, 60)), " ".join(w for w in words(rng, 20) for _ in range(4)), "too short", "a b c " * 30]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(frame(prose + junk)).collect()}
    assert [rows[i].kept for i in range(1, 45)] == [True] * 40 + [False] * 4
    assert rows[44].n_repeat_words == 90 and rows[44].base_failed and not rows[41].base_failed


def test_classifier_tells_held_out_junk(frame, spark):
    rng = random.Random(8)
    good = [" ".join(words(rng, 50)) for _ in range(300)]
    docs = frame(good + ["&& ".join(words(rng, 50)) for _ in range(100)])
    labels = spark.createDataFrame([(i, int(i <= 300)) for i in range(1, 401)], "doc_id long, quality int")
    rows = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels)).collect()
    test = [r for r in rows if r.held_out]
    assert len(test) > 40 and np.mean([r.predicted == (r.doc_id <= 300) for r in test]) > 0.95


def test_similar_groups_equal_all_pairs(frame, monkeypatch):
    rng = random.Random(9)
    texts = []
    for size in (3, 7, 12, 40, 40, 150, 400):
        base = words(rng, size)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 50))):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    for task in (similar_documents.TASK_SHINGLES, 300):  # the second deals groups over several tasks
        monkeypatch.setattr(similar_documents, "TASK_SHINGLES", task)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.link_similar(frame(texts)).collect()}
        assert got == {i + 1: (len(s), part[i] + 1) for i, s in enumerate(sets)}


def test_pseudonyms_keep_format_and_turn_back(frame):
    # Numbers and addresses made up for the test.
    text = "Call +1 (212) 555-0147 or ann.lee7@mail.example.com, card 4111 1111 1111 1111, born 1984-02-29, from 10.0.0.7."
    texts = [text, f"again: {text}", "4111 1111 1111 1112 and 1984-13-40 and 999.1.1.1 are no such values"]
    docs = frame(texts)
    hidden = pseudonyms.pseudonymize(docs, b"key")
    rows = {r.doc_id: r for r in hidden.collect()}
    assert [rows[i].n_replaced for i in (1, 2, 3)] == [5, 5, 0] and rows[3].text == texts[2]
    assert rows[2].text == "again: " + rows[1].text
    for value in ("555-0147", "ann.lee7", "4111 1111", "1984-02-29", "10.0.0.7"):
        assert value not in rows[1].text
    back = pseudonyms.pseudonymize(hidden.select("doc_id", "text"), b"key", step=-1)
    assert {r.doc_id: r.text for r in back.collect()} == {i + 1: t for i, t in enumerate(texts)}


def test_cards_beside_other_numbers_are_replaced(frame):
    # Card numbers, dates and codes made up for the test.
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "41111111 11111111"]
    around = ["{} 12/27", "{} 123", "{} 1234", "12/27 {}", "order 12 {} 0042", "1234 5678 {}", "no. 77-{}", "Visa-{}-x", "{} {}",
              "{} 2027-12-31", "{} 31.12.2027", "{} 10.0.0.7", "{} 123-45-6789"]
    texts = [form.replace("{}", card) for card in cards for form in around]
    other = ["4111 1111 1111 1112 12/27", "10 20 30 40 50 60 70 80 90 11 12 13", "0.4111111111111111"]
    hidden = pseudonyms.pseudonymize(frame(texts + other), b"key")
    rows = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert rows[len(texts):] == other
    for i, (old, new) in enumerate(zip(texts, rows, strict=False)):
        assert cards[i // len(around)] not in new, (old, new)
        assert not any(v in new for v in ("2027-12-31", "31.12.2027", "10.0.0.7", "123-45-6789")), (old, new)
    back = pseudonyms.pseudonymize(hidden.select("doc_id", "text"), b"key", step=-1)
    assert [r.text for r in back.orderBy("doc_id").collect()] == texts + other


def test_check_digits():
    def slow(digits):
        return str(-sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10)
    rng = random.Random(8)
    for _ in range(300):
        digits = "".join(rng.choices("0123456789", k=rng.randint(1, 20)))
        assert pseudonyms.check_digit(digits) == slow(digits)


def test_long_tables_of_numbers_turn_back_quickly():
    rng = random.Random(9)
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", -1)
    for low, high in ((4, 4), (3, 5), (1, 19), (12, 16), (2, 8)):  # made-up numbers, a megabyte in all
        table = " ".join("".join(rng.choices("0123456789", k=rng.randint(low, high))) for _ in range(200_000 // high))
        new, count = names.replace(table)
        assert count > 100 and [len(group) for group in new.split()] == [len(group) for group in table.split()]
        assert back.replace(new) == (table, count)


def test_sources_come_to_their_targets(frame):
    rng = random.Random(10)
    docs = None
    for k, source in enumerate(("a", "b", "c", "d", None)):
        part = frame(["w " * rng.randint(1, 40) for _ in range(150 * (k + 1))], source, 1 + 10_000 * k)
        docs = part if docs is None else docs.unionByName(part)
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs).collect()
    sizes, weights = Counter(), dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2), strict=True))
    for r in rows:
        sizes[r.source] += r.size
    left, free, targets = 1.5 * sum(sizes.values()), dict(weights), {}
    while free:
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if shares[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else shares
        left -= sum(2 * sizes[s] for s in full)
        free = {s: w for s, w in free.items() if full and s not in full}
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * target and r.taken in (0, r.size, 2 * r.size) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 40
