"""The jobs, one package per business domain.

A job takes the session and the folder of the raw tables, and returns its main result. One that stores
anything also takes `out_dir`; without it, the job writes to a new folder on shared storage. Beside each job
stand the plain DataFrame functions that it is made of.
"""
