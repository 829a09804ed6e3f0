"""Conversation repair against trying all edits, and as a Spark job on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from shelfline.llm import conversation_repair as C


def cheapest_edits(messages: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the best repair, found by trying edits in order of cost and letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, done, roles = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if done == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", done, roles + role))
        if done < len(messages):
            role, fault = messages[done]
            heapq.heappush(heap, (cost + 4, letters + "D", done + 1, roles))
            if fault in (C.SOUND, C.CUT):
                extra = 3 if fault == C.CUT else 0
                heapq.heappush(heap, (cost + extra, letters + "K", done + 1, roles + role))
                for new in "ua":
                    heapq.heappush(heap, (cost + extra + 3, letters + "R", done + 1, roles + new))


def repair(messages: list[tuple[str, int]]) -> tuple[int, str]:
    found = C.Repair(bytes(C.INITIALS.index(role) for role, _ in messages), np.array([f for _, f in messages], np.uint8))
    return found.cost, "".join(found)


def test_repairs_equal_trying_all_edits():
    chance = random.Random(5)
    for _ in range(300):
        chat = [(chance.choice("suuaa-"), chance.choice([0, 0, 0, 1, 2, 3])) for _ in range(chance.randint(0, 6))]
        assert repair(chat) == cheapest_edits(chat), chat


def test_long_conversation_is_worked_out_in_blocks():
    chat = [("u", 0), ("a", 0)] * 5_000
    chat[7_000] = ("s", 0)
    assert repair(chat) == (3, "K" * 7_000 + "R" + "K" * 2_999)


def test_reports_and_edits_of_made_up_chats(spark):
    rows = [(1, 2, "assistant", "Hello!"), (1, 0, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", " "),
            (2, None, None, None), (3, 1, "user", "What is it"), (None, 1, "user", "Lost.")]
    chats = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, step int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r) for r in C.repair_reports(chats).collect()) == [
        (1, 3, 1, 1, 0, 1, 8, "KKDD", sha("user:Hi.\nassistant:Hello!")), (2, 0, 1, 0, 0, 0, 4, "D", sha("")),
        (3, 0, 0, 0, 1, 0, 4, "D", sha(""))]
    edits = C.repair_conversations(chats.where("conv_id = 1")).orderBy("step").collect()
    assert [(e.step, e.edit, e.role, e.text) for e in edits] == [
        (1, "K", "user", "Hi."), (2, "K", "assistant", "Hello!"), (3, "D", "assistant", "Hello!"), (4, "D", "user", " ")]
    assert C.repair_reports(chats.limit(0)).collect() == []
