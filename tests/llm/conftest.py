import os

# Python workers import the library too, wherever the tests are started from.
_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_root, os.environ.get("PYTHONPATH", "")])
