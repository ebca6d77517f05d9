"""Plain-Python statements of name matching and session replay, used as test oracles."""

import re


def norm(s):
    return re.sub(r"\s+", " ", s.lower()).strip()


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def sim(a, b):
    m = max(len(a), len(b))
    return 0 if m == 0 else (100 * (m - lev(a, b))) // m


def classify(name, cands):
    """(group_name, member, score) of the best candidate; cands are (group, text)."""
    n = norm(name)
    w = n.split(" ")
    runs = [" ".join(w[i:j]) for i in range(len(w)) for j in range(i + 1, len(w) + 1)]
    best = None
    for g, c in cands:
        cn = norm(c)
        sc = sim(n, cn)
        for r in runs:
            s = sim(r, cn)
            if s >= 80:
                sc = max(sc, s)
        key = (-sc, -len(cn), g, c)
        if best is None or key < best:
            best = key
    if best is None:
        return (None, None, 0)
    sc = -best[0]
    if sc < 55 or n == "":
        return (None, None, sc)
    return (best[2], best[3], sc)


def replay(turns, match, gate_of, edges):
    """Final state per session; turns are (session_id, seq, kind, text) sorted and distinct."""
    idle = dict(status="idle", equipment_name=None, group_name=None, question_id=None,
                last_answer=None, gate=None, verdict=None, stage=None)
    out, sess, st, k = {}, None, None, 0
    for sid, _seq, kind, text in turns:
        if sid != sess:
            sess, st, k = sid, dict(idle), 0
        if kind == "reset":
            st = dict(idle)
        elif kind == "message":
            if st["status"] == "idle":
                g = match(text) if text is not None else None
                if g is None or g not in gate_of:
                    st = dict(idle)
                else:
                    gate = gate_of[g]
                    st.update(equipment_name=text, group_name=g, gate=gate)
                    if gate:
                        st.update(status="asking", question_id="question_1", stage=3)
                        k = 0
                    else:
                        st.update(status="done", verdict=False, stage=3)
            elif st["status"] == "asking":
                nxt = edges.get((st["question_id"], text)) if text in ("yes", "no") else None
                if nxt is None:
                    st = dict(idle)
                else:
                    k += 1
                    st["last_answer"] = text
                    if nxt == "END":
                        st.update(status="done", question_id="question_end", verdict=text == "yes", stage=5 + k)
                    else:
                        st.update(question_id=nxt, stage=3 + k)
        out[sid] = (sid, st["status"], st["equipment_name"], st["group_name"], st["question_id"],
                    st["last_answer"], st["gate"], st["verdict"], st["stage"])
    return out
