"""Entry point for ``python -m chainlog``. This file can also be passed to ``spark-submit``."""

from chainlog.cli import main

if __name__ == "__main__":
    main()
