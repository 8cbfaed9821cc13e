"""Line program for the script job: one count token per line that starts with NASDAQ.

Reads raw price lines on standard input and prints ``LongValueSum:NASDAQ<TAB>1``
for every line whose text before the first comma is exactly ``NASDAQ``. One
trailing carriage return belongs to the line ending.
"""

import sys


def main() -> None:
    out = sys.stdout
    for raw in sys.stdin.buffer:
        line = raw.rstrip(b"\n")
        if line.endswith(b"\r"):
            line = line[:-1]
        if line.split(b",", 1)[0] == b"NASDAQ":
            out.write("LongValueSum:NASDAQ\t1\n")


if __name__ == "__main__":
    main()
