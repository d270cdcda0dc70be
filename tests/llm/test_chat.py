import hashlib
import os
import random

import pytest

from spokes.llm.chat import Budget, conversation_digests, format_conversations, read_turns
from spokes.llm.token_files import TOKENIZER_FILE

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


@pytest.fixture(scope="module")
def config():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(13)
    # Made up for the test: chats of random words with control strings, empty turns and odd roles.
    some = ["hello ", "<|end|>", "<|turn|>user<|text|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<<SYS>>", "<", "[", "\\", "|", "é 漢字 ", "\n", "<<|", "[\\\\/INST]"]
    rows = []
    for conv in range(60):
        roles = ["system"] * (conv % 3 == 0) + [rng.choice(["user", "assistant", "assistant", "tool", "a<|end|>b"]) for _ in range(rng.randrange(1, 30))]
        rows += [(conv, k, role, "".join(rng.choices(some, k=rng.choice([0, 3, 30, 90])))) for k, role in enumerate(roles)]
    rows += [(100, 0, "system", "Be kind."), *((100, k, ("user", "assistant")[k % 2], f"turn {k} " * (k % 7)) for k in range(1, 4000))]
    rows += [(101, 0, "user", "long " * 9000), (101, 1, "assistant", None), (101, 2, None, None), (102, None, "assistant", "x"), (102, 1, "user", "y")]
    return rows


def expected(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        found[conv] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return found


@pytest.mark.parametrize("budget", [Budget(), Budget(200, 60, 400), Budget(50, 0, 50)])
def test_every_turn_comes_back_once(spark, turns, config, budget):
    rows = random.Random(1).sample(turns, len(turns))
    windows = format_conversations(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA), config, budget).checkpoint()
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()} == expected(turns)
    for window in windows.collect():
        assert window.n_tokens <= budget.window or window.n_turns - window.n_repeated == 1
        assert window.n_turns == len(read_turns(window.text)) > window.n_repeated


def test_windows_keep_the_system_turn_and_some_history(spark, turns, config):
    frame = spark.createDataFrame([(*r, "own") for r in turns if r[0] == 100], SCHEMA)
    windows = format_conversations(frame, config, Budget(200, 60, 2000)).orderBy("start_token").collect()
    assert len(windows) > 50
    assert all(read_turns(w.text)[0] == ("system", "Be kind.") and read_turns(w.text).count(("system", "Be kind.")) == 1 for w in windows)
    for before, after in zip(windows, windows[1:]):
        history = read_turns(after.text)[1 : after.n_repeated]
        assert history and history == read_turns(before.text)[-len(history) :]


def test_repeated_rows_and_empty_table(spark, config):
    rows = [(1, 0, "assistant", "a", "")] * 3
    found = conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA), config)).first()
    assert (found.n_turns, found.loss_chars) == (3, 3)
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA), config)).count() == 0


def test_budget_must_make_sense():
    with pytest.raises(ValueError):
        Budget(window=10, history=10)
