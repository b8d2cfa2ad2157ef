"""Entry point for ``python -m careerrank`` and ``spark-submit``."""

from careerrank.cli import main

if __name__ == "__main__":
    main()
