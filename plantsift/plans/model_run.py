"""Language-model runs that can stop at any time without paying for a prompt twice.

Every call is kept as it ends, in a small file of its own that is named by the prompt's hash and the
number of the call.  Before a call, the task looks for these files.  A run that starts again, and a task
that Spark repeats after a lost executor, therefore go on from the last call kept.  Calls take seconds and
cost money, so a file for each is cheap.  Turn off speculative execution, which runs tasks twice at once.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

NO_REPLY = "no_reply"


def settle_prompts(
    prompts: DataFrame, model: Callable[[str, int], str], store_dir: str, most_calls: int = 3, at_once: int = 8
) -> DataFrame:
    """Call ``model(prompt, number_of_the_call)`` for every distinct ``prompt`` until it replies, at most ``most_calls`` times.

    ``store_dir`` is a folder that all executors reach; calls kept there by earlier runs count.  Each task makes
    up to ``at_once`` calls at the same time.  Returns prompt, reply, calls (over all runs) and error, 'no_reply'
    when all calls failed.  An exception of the model is a failed call; anything that ends the worker stops the run.
    """

    def settle(prompt: str) -> tuple[str, str | None, int, str | None]:
        files, root = fs.FileSystem.from_uri(store_dir)
        name = hashlib.sha256(prompt.encode()).hexdigest()
        folder = f"{root}/{name[:3]}"
        for number in range(1, most_calls + 1):
            path = f"{folder}/{name}-{number}.json"
            if files.get_file_info(path).type == fs.FileType.File:
                with files.open_input_stream(path) as kept:
                    reply = json.loads(kept.read())["reply"]
            else:
                try:
                    reply, error = model(prompt, number), None
                except Exception as failure:  # a failed call is kept, then repeated
                    reply, error = None, f"{type(failure).__name__}: {failure}"[:500]
                files.create_dir(folder)
                # Moved into place when complete, so a half-written file never counts.
                part = f"{path}.{uuid.uuid4().hex}"
                with files.open_output_stream(part) as kept:
                    kept.write(json.dumps({"prompt": prompt, "reply": reply, "error": error}).encode())
                files.move(part, path)
            if reply is not None:
                return prompt, reply, number, None
        return prompt, None, most_calls, NO_REPLY

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                yield pd.DataFrame(list(pool.map(settle, batch["prompt"])), columns=["prompt", "reply", "calls", "error"])

    distinct = prompts.select("prompt").where("prompt IS NOT NULL").distinct()
    return distinct.mapInPandas(run, "prompt string, reply string, calls int, error string")
