"""CLI tests against a filesystem-backed deployment."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import chainlog
from chainlog.cli import main
from chainlog.protocol import TRANSFER
from tests.support.builders import (
    address,
    body,
    frame,
    log,
    message,
    make_notification,
    transfer,
)
from tests.support.datasets import Dataset


@pytest.fixture
def landed(tmp_path):
    payloads = [
        {"result": "s"},
        make_notification("s", log(1, amount=11)),
        make_notification("s", log(2, address=address(0xBB))),
    ]
    return Dataset.write(
        tmp_path / "landed",
        subscription_frames=[
            frame(1, *indexed_payload) for indexed_payload in enumerate(payloads)
        ],
        webhook_bodies=[
            body(5, log(1, amount=99)),
            body(6, log(3, amount=33)),
            body(7, "not json"),
        ],
        topic_messages=[
            message(0, log(4, amount=44)),
            message(1, log(3, removed=True)),
            message(2, [log(5)]),
        ],
        raw_events=[transfer(1, 0, 2, 7)],
        wallet_labels=[{"wallet_address": address(1), "wallet_label": "phishing"}],
    ).folder


def run_in_subprocess(cwd, *args):
    env = os.environ | {"PYTHONPATH": str(Path(chainlog.__file__).parents[1])}
    command = [sys.executable, "-m", "chainlog", *args]
    return subprocess.run(
        command, env=env, cwd=cwd, capture_output=True, text=True, check=True
    ).stdout


def test_runs_builtin_job_by_name(spark, landed, capsys):
    main(["run", "token_balances", landed])
    assert address(2) in capsys.readouterr().out
