"""Fault injection helpers that simulate a job crashing between writes."""

from specimenflow import Destination


class Stopped(Exception):
    pass


def with_failure_after(destination: Destination, output_name: str) -> Destination:
    """Return a destination for the same folder that raises after writing ``output_name``."""

    def inject_failure(written_name: str) -> None:
        if written_name == output_name:
            raise Stopped

    return Destination(
        destination.spark,
        destination.folder,
        parallel_writes=1,
        on_written=inject_failure,
    )


def with_write_tracking(destination: Destination, written: list[str]) -> Destination:
    """Return a destination for the same folder that appends written output names to ``written``."""
    return Destination(destination.spark, destination.folder, on_written=written.append)
