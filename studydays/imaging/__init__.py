"""MRI processing: aggregate DICOM files to one row per series and validate the data acquired at each visit."""
