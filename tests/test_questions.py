"""Question bank: CSV source, choice packing and repeatable sampling."""

import os

from mastery.operators import questions
from mastery.sources.questions import read_question_bank_csv

# Made-up questions for the test, with commas, doubled quotes and a line break inside fields.
CSV = '''id,context,question,choice_1,choice_2,choice_3,choice_4,choice_5,answer,explanation
1,"A die, fair","What is ""E[X]""?",3.5,3,"4,5",6,,1,"Mean of 1..6
is 3.5"
2,,Pick one,a,b,c,d,e,,
'''


def test_csv_keeps_quotes_commas_and_breaks(spark, scratch):
    path = os.path.join(scratch.replace("file:", ""), "bank.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    rows = read_question_bank_csv(spark, path).orderBy("id").collect()
    assert rows[0].context == "A die, fair"
    assert rows[0].question == 'What is "E[X]"?'
    assert rows[0].choice_3 == "4,5" and rows[0].choice_5 is None
    assert rows[0].explanation == "Mean of 1..6\nis 3.5"
    assert rows[1].answer is None and rows[1].context is None
    packed = questions.pack_choices(read_question_bank_csv(spark, path)).orderBy("id").collect()
    assert packed[0].choices == ["3.5", "3", "4,5", "6", None]


def test_sample_is_repeatable_and_layout_free(spark, data_dir):
    from mastery.sources.tables import read_table

    bank = read_table(spark, os.path.join(data_dir, "sf0.01"), "question_bank")
    a = questions.sample_questions(bank, n=5, seed=7).collect()
    b = questions.sample_questions(bank.repartition(7).orderBy("explanation"), n=5, seed=7).collect()
    assert a == b and len(a) == 5
    bank_counts = {}
    for r in questions.pack_choices(bank).collect():
        bank_counts[repr(r)] = bank_counts.get(repr(r), 0) + 1
    for r in a:
        assert sum(repr(x) == repr(r) for x in a) <= bank_counts[repr(r)]
    c = questions.sample_questions(bank, n=5, seed=8).collect()
    assert a != c
    assert questions.sample_questions(bank, n=10_000, seed=1).count() == bank.count()
