"""tonecraft: review analytics and rewriting as Spark jobs.

The package reads raw review dumps and review tables, cleans and vectorizes
text, scores sentiment with a weighted ensemble, evaluates classifiers, draws
balanced samples, and rewrites reviews toward a target sentiment by swapping
their opinion words.  Everything is expressed with the DataFrame API so that
Catalyst plans the work and it scales out with the cluster.

Layout:
  functions/  Column -> Column text rules (cleaning, tokens, labels)
  sources/    readers and writers for raw dumps, CSV chunks and model files
  operators/  DataFrame -> DataFrame building blocks (TF-IDF, scoring, ...)
  plans/      whole jobs over a folder of tables, one function per job
  streaming/  Structured Streaming versions of the interactive jobs
"""

__version__ = "0.1.0"
