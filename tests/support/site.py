"""A fake site, served through a real HTTP session, that logs every request to a directory."""

import json
from collections import Counter
from pathlib import Path

from placeharvest.sources.live_web import LiveWeb
from tests.support.odd_tables import HEADER, render_place_page


class FakeSite:
    """Serve the page for place NAME at ``http://host/NAME``.

    A query string such as ``/NAME?503,error,200`` sets the outcomes of successive requests.
    """

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def web(self, dies_after: int | None = None, **options) -> LiveWeb:
        """Return a ``LiveWeb`` client for this site.

        If ``dies_after`` is set, a worker exits when it attempts a request after that many
        have been logged in total.
        """
        session_factory = _make_session_factory(self.folder, dies_after)
        return LiveWeb(**{"retry_delay": 0, "open_session": session_factory, **options})

    def requests(self) -> list[dict]:
        lines = (
            line
            for log in self.folder.iterdir()
            for line in log.read_text().splitlines()
        )
        return sorted(map(json.loads, lines), key=lambda request: request["at"])

    def counts(self) -> Counter:
        return Counter(request["name"] for request in self.requests())


def make_link_list(*names: str) -> str:
    return "link\n" + "".join(f'"http://site.example/{name}"\n' for name in names)


def make_detail_lines(*names: str) -> bytes:
    return "".join(f"{name},东城,,,,\r\n" for name in names).encode()


def make_detail_bytes(*names: str) -> bytes:
    return f"{HEADER}\r\n".encode("utf-8-sig") + make_detail_lines(*names)


def read_exported_files(out_dir: Path) -> dict[str, bytes]:
    """Return the content of each detail file, keyed by the base name of its link list."""
    return {
        p.name.removeprefix("detail_"): p.read_bytes()
        for p in out_dir.rglob("detail_*")
    }


def read_detail_tree(out_dir: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(out_dir): path.read_bytes()
        for path in out_dir.glob("*/*detail_*")
    }


def _make_session_factory(folder: Path, dies_after: int | None):
    page_template = render_place_page("{name}", "东城", phone_number="无，")

    # Nested so that it is pickled by value when sent to the workers.
    def open_session():
        import io
        import os
        import time
        import uuid
        from urllib.parse import urlsplit

        import requests
        import urllib3

        log = folder / uuid.uuid4().hex

        class SlowInfiniteStream(io.BufferedIOBase):
            def read1(self, _size=-1):
                time.sleep(0.01)
                return b"x"

        class FakeAdapter(requests.adapters.HTTPAdapter):
            def send(self, request, timeout=None, **_options):
                if dies_after == sum(
                    f.read_text().count("\n") for f in folder.iterdir()
                ):
                    os._exit(1)
                url = urlsplit(request.url)
                name = url.path[1:]
                outcomes = (url.query or "200").split(",")
                prior_attempts = sum(
                    f.read_text().count(f'"{request.url}"') for f in folder.iterdir()
                )
                outcome = outcomes[min(prior_attempts, len(outcomes) - 1)]
                entry = {
                    "url": request.url,
                    "name": name,
                    "at": time.time(),
                    "session": log.name,
                }
                entry |= {"timeout": timeout, "agent": request.headers["User-Agent"]}
                with log.open("a") as stream:
                    stream.write(json.dumps(entry) + "\n")
                if outcome == "error":
                    raise requests.ConnectionError("made-up outage")
                if name == "stall":
                    time.sleep(20 * timeout)
                response = requests.Response()
                response.request, response.url, response.status_code = (
                    request,
                    request.url,
                    int(outcome),
                )
                response.headers["Location"] = (
                    request.url if name == "loop" else "/moved"
                )
                body = (
                    SlowInfiniteStream()
                    if name == "drip"
                    else io.BytesIO(page_template.format(name=name).encode())
                )
                response.raw = urllib3.HTTPResponse(body, preload_content=False)
                return response

        session = requests.Session()
        session.mount("http://", FakeAdapter())
        return session

    return open_session
