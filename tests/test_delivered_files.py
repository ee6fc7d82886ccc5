"""Bronze loads from delivered CSV files, on rows made up for the tests."""

import pytest
from tierhouse.sources.csv_files import read_delivered

SALES = "a,b,c,d,e,f,g,h,i\r\nSO1,P1,11000,20240105,,,12.50,1,12.50\r\n"
FILES = {
    "cust_info/1.csv": "h1,h2,h3,h4,h5,h6,h7\r\n1, aw1 ,\"O\"\"Neil, Jo\",\"two\r\nlines\",M,F,2024-01-02\r\nx,AW2,A,B,M,F,2024-01-02\r\n",
    "cust_info/2.csv": "h1,h2,h3,h4,h5,h6,h7\r\n3,AW3,back\\slash,,M,\"\",\r\n",
    "prd_info/1.csv": "a,b,c,d,e,f,g\r\n1,CO-RF-P1,Frame,5,R ,2020-01-01,\r\n",
    "sales_details/1.csv": SALES,
    "loc_a101/1.csv": "a,b\r\nAW-1,DE\r\n",
    "cust_az12/1.csv": "\ufeffCID,BDATE,GEN\r\nAW1,01-02-1980,F\r\n\r\nAW2,\"01,02,1980\",M\r\na,b,c,d\r\n",
    "cust_az12/2.csv": "CID,BDATE,GEN\r\n  \r\nAW3,,\r\n",
    "px_cat_g1v2/1.csv": "a,b,c,d\r\nCO_RF,Components,Frames,Yes\r\n",
}


def _deliver(folder, **changed):
    for name, text in {**FILES, **changed}.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    return str(folder)


def test_lines_of_control_characters_are_read(spark, tmp_path):
    folder = _deliver(tmp_path / "in", **{"cust_az12/2.csv": "CID,BDATE,GEN\r\n\t\r\nAW3,,\r\n"})
    assert "\t" in {r.line for r in read_delivered(spark, folder, "cust_az12_lines").collect()}
