"""boxwise: Spark jobs for object-detection and segmentation data.

Image collections, label files, training-run outputs and raw model output are
read as DataFrames; the jobs prepare annotations, finish and evaluate
detections, parse validation logs and build run reports at cluster scale.
"""

__version__ = "0.1.0"
